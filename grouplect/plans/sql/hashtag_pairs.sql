-- uses: post_hashtags
WITH uses AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY hashtag) AS users FROM post_hashtags
)
SELECT
    a.hashtag AS hashtag_a,
    b.hashtag AS hashtag_b,
    count(DISTINCT a.user_id) AS n_users,
    a.users AS users_a,
    b.users AS users_b,
    n_users / sqrt(a.users * b.users) AS strength
FROM uses a JOIN uses b ON a.line_id = b.line_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.users, b.users
HAVING n_users >= 2
