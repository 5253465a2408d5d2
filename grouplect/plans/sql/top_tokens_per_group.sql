-- uses: relative_popularity
SELECT group_id, row_number() OVER best::INTEGER AS rank, token, group_users, n_users, popularity
FROM relative_popularity
WINDOW best AS (PARTITION BY group_id ORDER BY group_users / n_users DESC, token)
QUALIFY rank <= 10
