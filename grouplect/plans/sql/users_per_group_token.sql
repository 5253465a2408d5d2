-- uses: user_mentions
SELECT group_id, token, count(*) AS group_users FROM user_mentions GROUP BY ALL
