-- uses: post_tokens, frequent_tokens
WITH uses AS (
    SELECT line_id, token, count(*) OVER (PARTITION BY token) AS posts
    FROM post_tokens SEMI JOIN frequent_tokens USING (token)
),
pairs AS (
    SELECT
        a.token,
        b.token AS other_token,
        count(*) AS n_posts,
        n_posts / (a.posts + b.posts - n_posts) AS overlap
    FROM uses a JOIN uses b ON a.line_id = b.line_id AND a.token <> b.token
    GROUP BY a.token, b.token, a.posts, b.posts
    HAVING n_posts >= 10
)
SELECT token, row_number() OVER best::INTEGER AS rank, other_token, n_posts, overlap
FROM pairs
WINDOW best AS (PARTITION BY token ORDER BY overlap DESC, other_token)
QUALIFY rank <= 5
