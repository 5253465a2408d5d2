-- uses: post_details, post_tokens, author_groups
WITH originals AS (
    SELECT line_id
    FROM post_details
    QUALIFY source_post_id IS NULL
        AND (post_id IS NULL OR line_id = min(line_id) OVER (PARTITION BY post_id))
),
counts AS (
    SELECT
        group_id,
        token,
        count(DISTINCT user_id) AS group_users,
        sum(count(DISTINCT user_id)) OVER (PARTITION BY token)::BIGINT AS n_users
    FROM originals JOIN post_tokens USING (line_id) JOIN author_groups USING (user_id)
    GROUP BY group_id, token
)
SELECT
    group_id,
    row_number() OVER best::INTEGER AS rank,
    token,
    group_users,
    n_users,
    round(log2(group_users / n_users), 4) + 0.0 AS popularity
FROM counts
WHERE n_users >= 100
WINDOW best AS (PARTITION BY group_id ORDER BY group_users / n_users DESC, token)
QUALIFY rank <= 10
