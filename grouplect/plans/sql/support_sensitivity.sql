-- uses: users_per_group_token, users_per_token
WITH settings AS (
    SELECT * FROM unnest([10, 100, 1000]) AS a(min_users), unnest([3, 10, 50]) AS b(top_k)
),
leaders AS (
    SELECT min_users, top_k, group_id, token, group_users / n_users AS ratio
    FROM users_per_group_token
    JOIN users_per_token USING (token)
    JOIN settings ON n_users >= min_users
    WHERE group_id <> 7
    QUALIFY top_k >= row_number() OVER (
        PARTITION BY min_users, top_k, group_id ORDER BY ratio DESC, token
    )
)
SELECT
    s.min_users,
    s.top_k,
    target_name,
    coalesce(first(group_id ORDER BY ratio DESC, group_id), 7) AS group_id
FROM (SELECT * FROM settings, targets) s
LEFT JOIN leaders l ON l.min_users = s.min_users AND l.top_k = s.top_k AND contains(token, keyword)
GROUP BY s.min_users, s.top_k, target_name
