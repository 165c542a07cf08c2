-- The first line of each id in each current file, unless its name is excluded.
WITH lines AS (
    SELECT 'landed' AS source, * EXCLUDE (piece_id) FROM landed_lines
    UNION ALL BY NAME SELECT 'dump' AS source, * FROM catalogue_rows
), firsts AS (
    SELECT * FROM lines JOIN catalogue_files USING (source, file_key)
    WHERE skip_reason IS NULL AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY source, file_key, id ORDER BY line_id) = 1
)
SELECT * FROM firsts WHERE regexp_matches(name, exclude_regex) IS NOT TRUE
