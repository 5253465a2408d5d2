-- uses: post_tokens
SELECT token, list_sort(list(DISTINCT user_id)) AS user_ids, count(DISTINCT user_id) AS n_users
FROM post_tokens
GROUP BY token
