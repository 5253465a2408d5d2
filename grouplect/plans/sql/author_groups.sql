-- uses: assign_groups
SELECT DISTINCT user_id, group_id FROM assign_groups
