-- uses: post_details, author_groups
SELECT
    date_trunc('hour', created_at) AS hour_start,
    group_id,
    count(*) AS n_posts,
    count(DISTINCT user_id) AS n_users
FROM post_details JOIN author_groups USING (user_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
