-- uses: target_posts, post_details
SELECT
    time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(earlier) AS window_start,
    target_name,
    count(*) AS n_posts
FROM target_posts JOIN post_details USING (line_id), unnest([0, 15, 30, 45]) AS t(earlier)
WHERE created_at IS NOT NULL
GROUP BY ALL
