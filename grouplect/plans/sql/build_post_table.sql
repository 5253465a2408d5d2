-- uses: post_details, assign_groups
SELECT
    post_id,
    line_id,
    user_id,
    group_id,
    created_at,
    created_at::DATE AS post_date,
    text,
    source_post_id
FROM post_details JOIN assign_groups USING (line_id, user_id)
WHERE post_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY post_id)
