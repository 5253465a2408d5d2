-- uses: assign_groups
SELECT line_id, user_id, group_id, text FROM assign_groups
