-- uses: parse_posts
SELECT line_id, user_id, text, coalesce(group_id, 7) AS group_id
FROM parse_posts LEFT JOIN membership USING (user_id)
