-- uses: fold_token_case
SELECT line_id, user_id, tokens FROM fold_token_case
