-- uses: frequent_tokens
SELECT count(*) AS n_frequent FROM frequent_tokens
