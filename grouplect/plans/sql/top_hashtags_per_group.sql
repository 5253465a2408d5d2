-- uses: post_hashtags, author_groups
SELECT
    group_id,
    row_number() OVER best::INTEGER AS rank,
    hashtag,
    count(DISTINCT user_id) AS group_users,
    group_users / sum(group_users) OVER (PARTITION BY hashtag) AS share
FROM post_hashtags JOIN author_groups USING (user_id)
GROUP BY group_id, hashtag
WINDOW best AS (PARTITION BY group_id ORDER BY count(DISTINCT user_id) DESC, hashtag)
QUALIFY rank <= 10
