SELECT trim(listed_path, ' ' || chr(9) || chr(10) || chr(13)) AS file_path
FROM manifest
WHERE file_path <> ''
