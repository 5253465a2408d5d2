-- uses: post_details, author_groups
WITH placed AS (
    SELECT
        p.user_id,
        p.created_at::DATE AS post_date,
        if(c.user_id IS NULL, a.group_id, coalesce(c.group_id, 7)) AS group_id
    FROM post_details p
    JOIN author_groups a USING (user_id)
    LEFT JOIN membership_changes c
        ON c.user_id = p.user_id AND epoch_us(c.changed_at) <= epoch_us(p.created_at)
    WHERE p.created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.line_id ORDER BY c.changed_at DESC, c.group_id NULLS FIRST
    ) = 1
)
SELECT post_date, group_id, count(*) AS n_posts, count(DISTINCT user_id) AS n_users
FROM placed
GROUP BY ALL
