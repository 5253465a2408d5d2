-- uses: target_posts
SELECT
    user_id,
    group_id,
    target_name,
    count(*) AS n_posts,
    count(*) OVER (PARTITION BY user_id) AS n_targets,
    count(*) - lead(count(*), 1, 0) OVER standing AS margin
FROM target_posts
GROUP BY user_id, group_id, target_name
WINDOW standing AS (PARTITION BY user_id ORDER BY count(*) DESC, target_name)
QUALIFY row_number() OVER standing = 1
