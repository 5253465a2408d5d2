-- Of a repeated key the last counts, whereas DuckDB's paths find the first.
SELECT
    line_id,
    file_path,
    line_text,
    record,
    list_reverse(record ->> '$.*')[list_position(list_reverse(json_keys(record)), 'text')] AS text,
    record ->> '$.user.id_str' AS user_id,
    CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN NOT list_has_any(json_keys(record), ['text', 'id_str']) THEN 'message'
        WHEN text IS NULL OR user_id IS NULL THEN 'incomplete'
        ELSE 'post'
    END AS kind
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS record FROM raw_lines)
