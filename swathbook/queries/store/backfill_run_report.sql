WITH counts AS (
    SELECT file_key, count(*) AS listed, count(*) FILTER (odata_found) AS found, bool_or(has_bad_time) AS bad_time
    FROM built_products WHERE source = 'landed' AND with_lookup GROUP BY file_key
), statuses AS (
    SELECT file_key, coalesce(listed, 0) AS listed, coalesce(found, 0) AS found,
           CASE WHEN skip_reason IS NOT NULL THEN skip_reason
                WHEN file_key NOT IN (SELECT file_key FROM backfill_todo) THEN 'present'
                WHEN file_key IN (SELECT file_key FROM landed_piece_integrity WHERE md5_status = 'mismatch')
                    THEN 'bad_md5'
                WHEN file_key IN (SELECT file_key FROM landed_piece_integrity WHERE NOT has_id_column)
                    THEN 'no_id_column'
                WHEN bad_time THEN 'bad_time'
                ELSE 'built' END AS status
    FROM catalogue_files LEFT JOIN counts USING (file_key) WHERE source = 'landed'
)
SELECT file_key, status, if(status = 'built', listed, NULL) AS product_rows,
       if(status = 'built', found, NULL) AS odata_found, product_rows - odata_found AS odata_missing
FROM statuses
