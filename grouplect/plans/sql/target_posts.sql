-- uses: post_tokens, author_groups
SELECT DISTINCT line_id, target_name, user_id, group_id
FROM post_tokens JOIN targets ON contains(token, keyword) JOIN author_groups USING (user_id)
