-- uses: post_details, post_tokens, author_groups
WITH dated AS (
    SELECT line_id, date_trunc('week', created_at)::DATE AS week_start
    FROM post_details
    WHERE created_at IS NOT NULL
),
counts AS (
    SELECT
        week_start AS week,
        group_id,
        token,
        count(DISTINCT user_id) AS group_users,
        sum(count(DISTINCT user_id)) OVER (PARTITION BY week_start, token) AS n_users
    FROM dated JOIN post_tokens USING (line_id) JOIN author_groups USING (user_id)
    GROUP BY week_start, group_id, token
),
leaders AS (
    SELECT *, group_users / n_users AS ratio
    FROM counts
    WHERE n_users >= 100 AND group_id <> 7
    QUALIFY row_number() OVER (PARTITION BY week, group_id ORDER BY ratio DESC, token) <= 10
)
SELECT
    week_start,
    target_name,
    coalesce(first(group_id ORDER BY ratio DESC, group_id), 7) AS group_id,
    round(log2(max(ratio)), 4) + 0.0 AS popularity
FROM (SELECT DISTINCT week_start, target_name, keyword FROM dated, targets)
LEFT JOIN leaders ON week = week_start AND contains(token, keyword)
GROUP BY week_start, target_name
