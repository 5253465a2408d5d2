-- uses: post_details
WITH gaps AS (
    SELECT
        user_id,
        created_at,
        created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
    FROM post_details
    WHERE created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER so_far AS session
    FROM gaps
    WINDOW so_far AS (PARTITION BY user_id ORDER BY created_at)
)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_posts
FROM numbered
GROUP BY user_id, session
