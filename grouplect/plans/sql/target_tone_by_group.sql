-- uses: target_posts, tokenize_posts
WITH toned AS (
    SELECT
        line_id,
        list_has_any(tokens, [':)', ':-)', ';)', ':d']) AS happy,
        list_has_any(tokens, [':(', ':-(', ':''(']) AS sad
    FROM tokenize_posts
)
SELECT
    target_name,
    group_id,
    count(*) AS n_posts,
    count(*) FILTER (happy AND NOT sad) AS n_happy,
    count(*) FILTER (sad AND NOT happy) AS n_sad,
    (n_happy - n_sad) / nullif(n_happy + n_sad, 0) AS tone
FROM target_posts JOIN toned USING (line_id)
GROUP BY target_name, group_id
