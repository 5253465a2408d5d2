-- uses: users_per_token
SELECT count(*) AS n_tokens FROM users_per_token
