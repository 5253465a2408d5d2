-- uses: target_audiences, author_groups
SELECT
    t.target_name,
    g.group_id,
    count(*) AS n_authors,
    count(a.user_id) AS n_naming,
    n_naming / n_authors AS share,
    share / nullif(sum(count(a.user_id)) OVER whole / sum(count(*)) OVER whole, 0) AS lift
FROM (SELECT DISTINCT target_name FROM targets) t
JOIN author_groups g ON true
LEFT JOIN target_audiences a ON a.target_name = t.target_name AND a.user_id = g.user_id
GROUP BY t.target_name, g.group_id
WINDOW whole AS (PARTITION BY t.target_name)
