-- uses: post_details, author_groups
WITH links AS (
    SELECT
        user_id,
        translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS link,
        regexp_extract(link, '^https?://([^/:?#]+)', 1) AS host
    FROM post_details, unnest(urls) AS t(url)
)
SELECT
    group_id,
    row_number() OVER best::INTEGER AS rank,
    host,
    count(DISTINCT user_id) AS group_users,
    count(*) AS n_links
FROM links JOIN author_groups USING (user_id)
WHERE host <> ''
GROUP BY group_id, host
WINDOW best AS (PARTITION BY group_id ORDER BY count(DISTINCT user_id) DESC, host)
QUALIFY rank <= 10
