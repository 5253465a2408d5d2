-- uses: split_tokens, assign_groups
SELECT
    group_id,
    token_class,
    count(*) AS n_occurrences,
    count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY group_id) AS share
FROM split_tokens JOIN assign_groups USING (line_id)
GROUP BY group_id, token_class
