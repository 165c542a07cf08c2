WITH sound_pieces AS (
    SELECT piece_id, file_key FROM landed_piece_integrity WHERE md5_status <> 'mismatch' AND has_id_column
), files AS (
    SELECT * FROM catalogue_files SEMI JOIN sound_pieces USING (file_key)
    WHERE source = 'landed' AND mission IS NOT NULL AND NOT before_launch
    QUALIFY row_number() OVER (PARTITION BY platform, sensing_day ORDER BY generation DESC, file_key DESC) = 1
), firsts AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(COLUMNS('^(content_start|modification_date)$')),
                                       '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(regexp_replace(trim(COLUMNS('^(content_start|modification_date)$')),
                                             '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS "\1_at"
    FROM landed_lines SEMI JOIN sound_pieces USING (piece_id) JOIN files USING (file_key) WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY file_key, id ORDER BY line_id) = 1
)
SELECT l.platform, sensing_day, generation, l.id, if(r.id IS NULL, l.name, r.name) AS name,
       r.id IS NOT NULL AS odata_found, if(odata_found, r.content_start, content_start_at) AS content_start,
       if(odata_found, r.modification_date, modification_date_at) AS modification_date
FROM firsts l LEFT JOIN chosen_records r ON r.id = l.id WHERE regexp_matches(l.name, exclude_regex) IS NOT TRUE
