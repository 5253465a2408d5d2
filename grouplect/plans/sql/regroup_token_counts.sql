-- uses: user_mentions, users_per_group_token, merge_membership_changes
WITH regrouped AS (
    SELECT coalesce(m.group_id, 7) AS group_id, token, count(*) AS new_users
    FROM user_mentions LEFT JOIN merge_membership_changes m USING (user_id)
    GROUP BY 1, 2
)
SELECT
    group_id,
    token,
    coalesce(group_users, 0) AS users_before,
    coalesce(new_users, 0) AS users_after
FROM users_per_group_token FULL JOIN regrouped USING (group_id, token)
WHERE users_before <> users_after
