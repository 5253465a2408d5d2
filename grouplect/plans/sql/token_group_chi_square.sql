-- uses: frequent_tokens, user_mentions, mapped_posts
WITH sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS size FROM mapped_posts GROUP BY group_id
),
users AS (
    SELECT token, group_id, count(*) AS used
    FROM user_mentions SEMI JOIN membership USING (user_id)
    GROUP BY ALL
),
cells AS (
    SELECT
        token,
        size,
        coalesce(used, 0) AS observed,
        size * sum(coalesce(used, 0)) OVER whole / sum(size) OVER whole AS expected
    FROM frequent_tokens LEFT JOIN sizes ON true LEFT JOIN users USING (token, group_id)
    WINDOW whole AS (PARTITION BY token)
)
SELECT
    token,
    sum(observed)::BIGINT AS n_members,
    sum(
        if(expected > 0, (observed - expected) ** 2 / expected, 0)
        + if(expected < size, (observed - expected) ** 2 / (size - expected), 0)
    ) AS chi_square
FROM cells
GROUP BY token
