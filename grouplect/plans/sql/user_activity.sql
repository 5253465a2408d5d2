-- uses: post_details, author_groups
SELECT
    user_id,
    group_id,
    first(screen_name ORDER BY created_at DESC NULLS LAST, line_id DESC)
        FILTER (screen_name IS NOT NULL) AS screen_name,
    count(*) AS n_posts,
    count(source_post_id) AS n_reposts,
    count(DISTINCT created_at::DATE) AS n_days,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM post_details JOIN author_groups USING (user_id)
GROUP BY user_id, group_id
