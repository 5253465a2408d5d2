-- uses: post_details, author_groups
SELECT
    group_id,
    row_number() OVER best::INTEGER AS rank,
    source_post_id,
    count(DISTINCT user_id) AS group_users,
    sum(group_users) OVER (PARTITION BY source_post_id)::BIGINT AS n_users,
    min(created_at) AS first_at
FROM post_details JOIN author_groups USING (user_id)
WHERE source_post_id IS NOT NULL
GROUP BY group_id, source_post_id
WINDOW best AS (PARTITION BY group_id ORDER BY count(DISTINCT user_id) DESC, source_post_id)
QUALIFY rank <= 10
