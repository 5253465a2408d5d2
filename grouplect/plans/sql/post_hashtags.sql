-- uses: post_details
SELECT DISTINCT line_id, user_id, lower(tag) AS hashtag
FROM post_details, unnest(hashtags) AS t(tag)
