-- uses: line_records
SELECT line_id, kind FROM line_records
