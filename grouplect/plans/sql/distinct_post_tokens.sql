-- uses: tokenize_posts
SELECT line_id, user_id, list_filter(tokens, lambda t, i: list_position(tokens, t) = i) AS tokens
FROM tokenize_posts
