-- uses: relative_popularity
WITH lengths AS (
    SELECT group_id, sqrt(sum(group_users ** 2)) AS length FROM relative_popularity GROUP BY 1
)
SELECT
    a.group_id AS group_a,
    b.group_id AS group_b,
    count(y.token) AS n_shared,
    coalesce(sum(x.group_users * y.group_users), 0) / (a.length * b.length) AS cosine
FROM lengths a
JOIN lengths b ON a.group_id < b.group_id
JOIN relative_popularity x ON x.group_id = a.group_id
LEFT JOIN relative_popularity y ON y.group_id = b.group_id AND y.token = x.token
GROUP BY a.group_id, b.group_id, a.length, b.length
