-- uses: line_records
SELECT
    line_id,
    record ->> '$.id_str' AS post_id,
    make_timestamp(
        epoch_us(try_strptime((record ->> '$.created_at')[5:], '%b %d %H:%M:%S %z %Y'))
    ) AS created_at,
    user_id,
    record ->> '$.user.name' AS user_name,
    record ->> '$.user.screen_name' AS screen_name,
    record ->> '$.retweeted_status.id_str' AS source_post_id,
    record ->> '$.retweeted_status.user.id_str' AS source_user_id,
    [tag FOR tag IN (record ->> '$.entities.hashtags[*]') IF tag IS NOT NULL] AS hashtags,
    [url FOR url IN (record ->> '$.entities.urls[*]') IF url IS NOT NULL] AS urls
FROM line_records
WHERE kind = 'post'
