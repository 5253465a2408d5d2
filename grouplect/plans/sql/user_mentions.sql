-- uses: post_tokens, author_groups
SELECT DISTINCT user_id, token, group_id FROM post_tokens JOIN author_groups USING (user_id)
