-- uses: line_records
SELECT line_id, user_id, text FROM line_records WHERE kind = 'post'
