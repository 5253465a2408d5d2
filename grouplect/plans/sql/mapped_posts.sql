-- uses: parse_posts
SELECT line_id, user_id, text, group_id FROM parse_posts JOIN membership USING (user_id)
