-- uses: author_groups
SELECT
    coalesce(m.group_id, a.group_id) AS group_id,
    count(m.user_id) AS n_members,
    count(a.user_id) AS n_authors,
    count(*) FILTER (a.user_id IS NULL) AS n_silent,
    count(a.user_id) / (SELECT nullif(count(*), 0) FROM author_groups) AS author_share
FROM membership m FULL JOIN author_groups a ON a.user_id = m.user_id
GROUP BY 1
