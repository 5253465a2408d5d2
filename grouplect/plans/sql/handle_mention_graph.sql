-- uses: post_details, split_tokens
WITH dated AS (SELECT * FROM post_details WHERE created_at IS NOT NULL),
sightings AS (
    SELECT lower('@' || screen_name) AS handle, created_at AS seen_at, min(user_id) AS bearer
    FROM dated
    GROUP BY ALL
),
uses AS (
    SELECT line_id, user_id, created_at, lower(token) AS handle
    FROM dated JOIN split_tokens USING (line_id)
    WHERE source_post_id IS NULL AND token_class = 'mention'
),
resolved AS (
    SELECT line_id, user_id, created_at, coalesce(bearer, first_bearer) AS mentioned_user_id
    FROM uses
    JOIN (SELECT handle, arg_min(bearer, seen_at) AS first_bearer FROM sightings GROUP BY ALL) firsts
        ON firsts.handle = uses.handle
    ASOF LEFT JOIN sightings ON sightings.handle = uses.handle AND created_at >= seen_at
)
SELECT
    user_id,
    mentioned_user_id,
    count(DISTINCT line_id) AS n_posts,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM resolved
WHERE user_id != mentioned_user_id
GROUP BY ALL
