-- uses: top_tokens_per_group
SELECT DISTINCT target_name, keyword, group_id, token, rank, popularity
FROM top_tokens_per_group JOIN targets ON contains(token, keyword)
WHERE group_id <> 7
