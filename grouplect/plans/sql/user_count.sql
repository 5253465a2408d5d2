-- uses: parse_posts
SELECT count(DISTINCT user_id) AS n_users FROM parse_posts
