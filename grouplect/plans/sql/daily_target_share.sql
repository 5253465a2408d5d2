-- uses: target_posts, post_details
WITH days AS (
    SELECT
        created_at::DATE AS post_date,
        t.target_name,
        count(n.line_id) AS n_posts,
        count(*) AS total
    FROM (SELECT DISTINCT target_name FROM targets) t
    JOIN post_details p ON created_at IS NOT NULL
    LEFT JOIN target_posts n ON n.target_name = t.target_name AND n.line_id = p.line_id
    GROUP BY ALL
)
SELECT
    post_date,
    target_name,
    n_posts,
    n_posts / total AS share,
    sum(n_posts) OVER past_week / sum(total) OVER past_week AS share_7d
FROM days
WINDOW past_week AS (PARTITION BY target_name ORDER BY post_date RANGE INTERVAL 6 DAYS PRECEDING)
