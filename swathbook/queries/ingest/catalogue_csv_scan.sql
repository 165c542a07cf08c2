SELECT file_key, id, name, content_length, ingestion_date, content_start, content_end, modification_date,
       checksum_algorithm, checksum_value, s3_path, bbox_wkt
FROM listed_rows
WHERE source = 'landed' AND file_key NOT IN (SELECT file_key FROM landed_piece_integrity WHERE NOT has_id_column)
