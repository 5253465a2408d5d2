-- uses: tokenize_posts
SELECT token, count(*) AS n_occurrences, count(DISTINCT line_id) AS n_posts
FROM tokenize_posts, unnest(tokens) AS t(token)
GROUP BY token
