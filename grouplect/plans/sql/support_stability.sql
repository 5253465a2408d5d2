-- uses: user_mentions, frequent_tokens, author_checksums
WITH runs AS (SELECT * FROM range(10) AS r(run)),
counts AS (
    SELECT
        run,
        group_id,
        token,
        count(*) AS group_users,
        sum(count(*)) OVER (PARTITION BY run, token) AS n_users
    FROM user_mentions
    SEMI JOIN frequent_tokens USING (token)
    JOIN author_checksums USING (user_id)
    JOIN runs ON checksum % 10 <> run
    GROUP BY run, group_id, token
),
leaders AS (
    SELECT *, group_users / n_users AS ratio
    FROM counts
    WHERE n_users >= 100 AND group_id <> 7
    QUALIFY row_number() OVER (PARTITION BY run, group_id ORDER BY ratio DESC, token) <= 10
),
verdicts AS (
    SELECT target_name, coalesce(first(group_id ORDER BY ratio DESC, group_id), 7) AS group_id
    FROM (SELECT * FROM runs, targets) r
    LEFT JOIN leaders l ON l.run = r.run AND contains(token, keyword)
    GROUP BY r.run, target_name
)
SELECT target_name, group_id, count(*) AS n_runs FROM verdicts GROUP BY ALL
