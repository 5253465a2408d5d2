-- uses: line_records
SELECT line_id, file_path, line_text FROM line_records WHERE kind IN ('post', 'incomplete')
