SELECT file_key, id, line_id, name, content_length, modification_date FROM catalogue_rows WHERE id <> ''
QUALIFY line_id = min(line_id) OVER (PARTITION BY file_key, id)
