-- uses: relative_popularity, author_groups
WITH sizes AS (SELECT group_id, count(*) AS size FROM author_groups GROUP BY group_id),
scored AS (
    SELECT
        group_id,
        token,
        group_users + 0.5::DOUBLE AS a,
        size - group_users + 0.5::DOUBLE AS b,
        n_users - group_users + 0.5::DOUBLE AS c,
        (SELECT count(*) FROM author_groups) + 2 - a - b - c AS d
    FROM relative_popularity JOIN sizes USING (group_id)
)
SELECT group_id, row_number() OVER best::INTEGER AS rank, token, z_score
FROM (SELECT *, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z_score FROM scored)
WINDOW best AS (PARTITION BY group_id ORDER BY z_score DESC, token)
QUALIFY rank <= 10
