-- uses: target_audiences
WITH audiences AS (
    SELECT target_name, list_distinct(list(user_id)) AS users
    FROM targets LEFT JOIN target_audiences USING (target_name)
    GROUP BY target_name
)
SELECT
    a.target_name AS target_a,
    b.target_name AS target_b,
    len(a.users) + len(b.users) - len(list_distinct(a.users || b.users)) AS n_both,
    len(a.users) - n_both AS n_only_a,
    len(b.users) - n_both AS n_only_b,
    n_both / nullif(n_both + n_only_a + n_only_b, 0) AS overlap
FROM audiences a JOIN audiences b ON a.target_name < b.target_name
