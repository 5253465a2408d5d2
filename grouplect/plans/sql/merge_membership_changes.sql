WITH deciding AS (
    SELECT user_id, group_id, make_timestamp(epoch_us(changed_at)) AS changed_at
    FROM membership_changes
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY changed_at DESC, group_id NULLS FIRST
    ) = 1
)
SELECT * FROM deciding WHERE group_id IS NOT NULL
UNION ALL
SELECT user_id, group_id, NULL FROM membership ANTI JOIN deciding USING (user_id)
