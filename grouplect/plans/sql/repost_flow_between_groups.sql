-- uses: repost_graph
WITH flows AS (
    SELECT
        coalesce(reposter.group_id, 7) AS group_id,
        coalesce(reposted.group_id, 7) AS source_group_id,
        sum(weight)::BIGINT AS weight,
        count(DISTINCT edge.user_id) AS n_users
    FROM repost_graph edge
    LEFT JOIN membership reposter ON reposter.user_id = edge.user_id
    LEFT JOIN membership reposted ON reposted.user_id = edge.source_user_id
    GROUP BY 1, 2
)
SELECT *, weight / sum(weight) OVER (PARTITION BY group_id) AS share FROM flows
