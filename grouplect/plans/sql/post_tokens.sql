-- uses: tokenize_posts
SELECT DISTINCT line_id, user_id, token FROM tokenize_posts, unnest(tokens) AS t(token)
