-- uses: post_details
SELECT
    repost.line_id,
    original.line_id AS source_line_id,
    repost.source_post_id,
    date_diff('second', original.created_at, repost.created_at) AS delay_seconds
FROM post_details repost
JOIN post_details original ON original.post_id = repost.source_post_id
WHERE original.source_post_id IS NULL AND delay_seconds BETWEEN 0 AND 3600
