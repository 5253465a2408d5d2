-- uses: manifest_entries, line_records, post_details
WITH repeats AS (
    SELECT line_id, true AS is_repeat
    FROM post_details
    WHERE post_id IS NOT NULL
    QUALIFY line_id > min(line_id) OVER (PARTITION BY post_id)
),
paths AS (SELECT file_path FROM raw_lines UNION SELECT file_path FROM manifest_entries)
SELECT
    file_path,
    (SELECT count(*) FROM manifest_entries e WHERE e.file_path = paths.file_path) AS times_listed,
    count(line_id) AS n_lines,
    count(*) FILTER (kind = 'post') AS n_posts,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    count(*) FILTER (kind = 'message') AS n_messages,
    count(*) FILTER (kind = 'incomplete') AS n_incomplete,
    count(is_repeat) AS n_repeats
FROM paths LEFT JOIN line_records USING (file_path) LEFT JOIN repeats USING (line_id)
GROUP BY file_path
