-- uses: manifest_entries, corpus_counts, assign_groups, post_tokens
WITH listed AS (
    SELECT line_id, group_id
    FROM manifest_entries JOIN raw_lines USING (file_path) JOIN assign_groups USING (line_id)
),
counts AS (
    SELECT group_id, token, count(DISTINCT user_id) AS group_users
    FROM listed JOIN post_tokens USING (line_id)
    GROUP BY ALL
),
totals AS (SELECT token, sum(group_users)::BIGINT AS n_users FROM counts GROUP BY token),
leaders AS (
    SELECT
        group_id,
        token,
        group_users / n_users AS ratio,
        row_number() OVER (PARTITION BY group_id ORDER BY ratio DESC, token) AS rank
    FROM counts JOIN totals USING (token)
    WHERE n_users >= 100
    QUALIFY rank <= 10
),
entries AS (
    SELECT 'lines' AS section, n_lines AS n FROM corpus_counts
    UNION ALL BY NAME
    SELECT 'users' AS section, n_users AS n FROM corpus_counts
    UNION ALL BY NAME
    SELECT 'group_posts' AS section, group_id, count(*) AS n FROM listed GROUP BY group_id
    UNION ALL BY NAME
    SELECT 'tokens' AS section, count(*) AS n FROM totals
    UNION ALL BY NAME
    SELECT 'frequent_tokens' AS section, count(*) AS n FROM totals WHERE n_users >= 100
    UNION ALL BY NAME
    SELECT
        'overall' AS section,
        row_number() OVER (ORDER BY n_users DESC, token) AS rank,
        token AS item,
        n_users AS n
    FROM totals
    WHERE n_users >= 100
    QUALIFY rank <= 20
    UNION ALL BY NAME
    SELECT
        'group_top' AS section,
        group_id,
        rank,
        token AS item,
        round(log2(ratio), 4) + 0.0 AS popularity
    FROM leaders
    UNION ALL BY NAME
    SELECT
        'support' AS section,
        target_name AS item,
        coalesce(first(group_id ORDER BY ratio DESC, group_id), 7) AS group_id
    FROM targets LEFT JOIN leaders ON contains(token, keyword) AND group_id <> 7
    GROUP BY target_name
)
SELECT
    section,
    row_number() OVER (PARTITION BY section ORDER BY group_id, rank, item)::INTEGER AS entry_no,
    group_id,
    rank::INTEGER AS rank,
    item,
    n,
    popularity
FROM entries
