-- uses: frequent_tokens, vocabulary_size
SELECT
    row_number() OVER (ORDER BY n_users DESC, token)::INTEGER AS rank,
    token,
    n_users,
    (SELECT n_tokens FROM vocabulary_size) AS n_tokens,
    count(*) OVER () AS n_frequent
FROM frequent_tokens
QUALIFY rank <= 20
