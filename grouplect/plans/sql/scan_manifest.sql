-- uses: manifest_entries
SELECT file_path, coalesce(line_text, '') AS line_text
FROM manifest_entries JOIN raw_lines USING (file_path)
