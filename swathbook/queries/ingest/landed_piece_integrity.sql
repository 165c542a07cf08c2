WITH checked AS (
    SELECT piece_id, file_key, md5(csv_text) AS actual_md5, strlen(csv_text) AS actual_bytes,
           CASE WHEN coalesce(listed_md5, '') = '' THEN 'unchecked'
                WHEN listed_md5 = actual_md5 THEN 'ok' ELSE 'mismatch' END AS md5_status,
           list_contains(string_split(regexp_split_to_array(csv_text, '\r?\n')[1], ';'), 'Id') AS has_id_column
    FROM landed_csv WHERE file_key ILIKE '%.csv'
)
SELECT *, bool_and(md5_status <> 'mismatch' AND has_id_column) OVER (PARTITION BY file_key) AS file_accepted
FROM checked
