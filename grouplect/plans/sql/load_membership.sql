SELECT DISTINCT user_id, group_id FROM membership
