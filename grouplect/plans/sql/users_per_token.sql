-- uses: post_tokens
SELECT token, count(DISTINCT user_id) AS n_users, n_users >= 100 AS is_frequent
FROM post_tokens
GROUP BY token
