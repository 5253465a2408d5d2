-- uses: user_mentions, frequent_tokens
SELECT * FROM user_mentions SEMI JOIN frequent_tokens USING (token)
