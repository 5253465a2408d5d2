-- uses: parse_posts
WITH numeric_decoded AS (
    SELECT
        line_id,
        user_id,
        list_reduce(
            list_filter(found, lambda entity, i: list_position(found, entity) = i),
            lambda result, entity: CASE
                WHEN try_cast(entity[3:-2] AS INTEGER) NOT BETWEEN 55296 AND 57343
                    AND try_cast(entity[3:-2] AS INTEGER) <= 1114111
                THEN replace(result, entity, chr(entity[3:-2]::INTEGER))
                ELSE result
            END,
            text
        ) AS text
    FROM (SELECT *, regexp_extract_all(text, '&#[0-9]+;') AS found FROM parse_posts)
)
SELECT
    line_id,
    user_id,
    list_reduce(
        list_filter(
            found, lambda entity, i: list_position(found, entity) = i AND entity <> '&amp;'
        ),
        lambda result, entity: replace(
            replace(result, entity, coalesce(chr(($HTML4_CODE_POINTS)[entity[2:-2]]), entity)),
            '&amp;',
            ' and '
        ),
        text
    ) AS text
FROM (SELECT *, regexp_extract_all(text, '&\w+;') AS found FROM numeric_decoded)
