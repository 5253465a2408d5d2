-- uses: top_tokens_per_group
SELECT
    target_name,
    coalesce(first(group_id ORDER BY group_users / n_users DESC, group_id), 7) AS group_id
FROM targets LEFT JOIN top_tokens_per_group ON contains(token, keyword) AND group_id <> 7
GROUP BY target_name
