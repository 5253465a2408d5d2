-- uses: tokenize_posts, author_groups
WITH phrases AS (
    SELECT user_id, unnest(tokens[:-2]) AS first_token, unnest(tokens[2:]) AS second_token
    FROM tokenize_posts
    WHERE len(tokens) > 1
),
counts AS (
    SELECT
        group_id,
        first_token,
        second_token,
        count(DISTINCT user_id) AS group_users,
        sum(group_users) OVER (PARTITION BY first_token, second_token)::BIGINT AS n_users
    FROM phrases JOIN author_groups USING (user_id)
    GROUP BY group_id, first_token, second_token
)
SELECT
    group_id,
    row_number() OVER best::INTEGER AS rank,
    first_token,
    second_token,
    group_users,
    n_users,
    round(log2(group_users / n_users), 4) + 0.0 AS popularity
FROM counts
WHERE n_users >= 20
WINDOW best AS (
    PARTITION BY group_id ORDER BY group_users / n_users DESC, first_token, second_token
)
QUALIFY rank <= 10
