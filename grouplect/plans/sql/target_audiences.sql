-- uses: target_posts
SELECT DISTINCT target_name, user_id FROM target_posts
