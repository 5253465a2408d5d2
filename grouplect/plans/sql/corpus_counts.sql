-- uses: manifest_entries, line_records
SELECT
    count(*) AS n_lines,
    count(*) FILTER (kind = 'post') AS n_posts,
    count(DISTINCT user_id) FILTER (kind = 'post') AS n_users
FROM manifest_entries JOIN line_records USING (file_path)
