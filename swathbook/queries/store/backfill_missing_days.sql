SELECT platform, sensing_day, generation, id, name, odata_found, content_start, content_end, content_length,
       ingestion_date, modification_date, s3_path, checksum_md5
FROM built_products
WHERE source = 'landed' AND with_lookup
  AND file_key IN (SELECT file_key FROM backfill_run_report WHERE status = 'built')
