-- uses: post_tokens, post_details, frequent_tokens
WITH days AS (
    SELECT created_at::DATE AS post_date, token, count(DISTINCT user_id) AS day_users
    FROM post_tokens
    JOIN post_details USING (line_id, user_id)
    SEMI JOIN frequent_tokens USING (token)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        today.*,
        coalesce(yesterday.day_users, 0) AS previous_users,
        (today.day_users + 1) / (previous_users + 1) AS growth
    FROM days today
    LEFT JOIN days yesterday
        ON yesterday.token = today.token AND yesterday.post_date = today.post_date - 1
)
SELECT post_date, row_number() OVER best::INTEGER AS rank, token, day_users, previous_users, growth
FROM compared
WINDOW best AS (PARTITION BY post_date ORDER BY growth DESC, token)
QUALIFY rank <= 10
