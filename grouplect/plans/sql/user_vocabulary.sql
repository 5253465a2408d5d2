-- uses: tokenize_posts
SELECT user_id, vocabulary AS tokens, len(vocabulary) AS n_tokens
FROM (
    SELECT user_id, list_sort(list_distinct(flatten(list(tokens)))) AS vocabulary
    FROM tokenize_posts
    GROUP BY user_id
)
