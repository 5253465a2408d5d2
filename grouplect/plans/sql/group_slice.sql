-- uses: user_mentions
SELECT * FROM user_mentions WHERE group_id = 0
