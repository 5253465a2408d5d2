-- uses: attach_token_totals
SELECT *, round(log2(group_users / n_users), 4) + 0.0 AS popularity FROM attach_token_totals
