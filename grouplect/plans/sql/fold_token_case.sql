-- uses: normalize_posts
SELECT
    line_id,
    user_id,
    [if(regexp_matches(t, $URL_PATTERN), t, lower(t)) FOR t IN written_tokens] AS tokens,
    written_tokens
FROM (SELECT *, regexp_extract_all(text, $TOKEN_PATTERN) AS written_tokens FROM normalize_posts)
