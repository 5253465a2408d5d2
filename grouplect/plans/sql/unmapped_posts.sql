-- uses: parse_posts
SELECT * FROM parse_posts ANTI JOIN membership USING (user_id)
