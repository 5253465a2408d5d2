-- uses: normalize_posts
WITH tokenized AS (
    SELECT line_id, regexp_extract_all(text, $TOKEN_PATTERN) AS tokens FROM normalize_posts
),
numbered AS (
    SELECT line_id, generate_subscripts(tokens, 1)::INTEGER AS position, unnest(tokens) AS token
    FROM tokenized
)
SELECT *, $TOKEN_CLASS AS token_class FROM numbered
