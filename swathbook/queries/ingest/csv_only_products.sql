SELECT platform, sensing_day, id, name, content_start, content_end, ingestion_date, modification_date,
       bad_ingestion_time OR bad_own_time AS has_bad_time, content_length, checksum_md5, checksum_blake3, s3_path
FROM typed_rows WHERE source = 'dump'
