-- uses: post_details
SELECT user_id, source_user_id, count(DISTINCT source_post_id) AS weight
FROM post_details
WHERE source_post_id IS NOT NULL AND source_user_id <> user_id
GROUP BY ALL
