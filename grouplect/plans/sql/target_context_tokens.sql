-- uses: target_posts, post_tokens, frequent_tokens
WITH counts AS (
    SELECT target_name, token, count(DISTINCT user_id) AS target_users, n_users
    FROM target_posts JOIN post_tokens USING (line_id, user_id) JOIN frequent_tokens USING (token)
    GROUP BY ALL
)
SELECT
    target_name,
    row_number() OVER best::INTEGER AS rank,
    token,
    target_users,
    n_users,
    round(log2(target_users / n_users), 4) + 0.0 AS popularity
FROM counts
ANTI JOIN targets t ON t.target_name = counts.target_name AND contains(token, keyword)
WINDOW best AS (PARTITION BY target_name ORDER BY target_users / n_users DESC, token)
QUALIFY rank <= 10
