-- uses: users_per_group_token, frequent_tokens
SELECT * FROM users_per_group_token JOIN frequent_tokens USING (token)
