-- uses: post_details
SELECT
    line_id,
    created_at,
    date_diff('second', created_at, max(created_at) OVER earlier) AS lag_seconds
FROM post_details
WINDOW earlier AS (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY lag_seconds > 600
