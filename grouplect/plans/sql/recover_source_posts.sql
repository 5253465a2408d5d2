-- uses: post_details, line_records
WITH reposts AS (
    SELECT
        post_details.*,
        record ->> '$.retweeted_status.text' AS source_text,
        record ->> '$.retweeted_status.created_at' AS source_time,
        count(DISTINCT post_details.user_id) OVER (PARTITION BY source_post_id) AS n_reposters
    FROM post_details JOIN line_records USING (line_id)
    WHERE source_post_id IS NOT NULL
        AND source_post_id NOT IN (SELECT post_id FROM post_details WHERE post_id IS NOT NULL)
)
SELECT
    source_post_id AS post_id,
    line_id,
    source_user_id AS user_id,
    coalesce(group_id, 7) AS group_id,
    make_timestamp(epoch_us(try_strptime(source_time[5:], '%b %d %H:%M:%S %z %Y'))) AS created_at,
    source_text AS text,
    n_reposters
FROM reposts LEFT JOIN membership ON membership.user_id = source_user_id
WHERE source_text IS NOT NULL AND source_user_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY source_post_id)
