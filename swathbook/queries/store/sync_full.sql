SELECT platform, sensing_day, generation, id, name, rebuilt, odata_found, content_start, content_length,
       modification_date, s3_path, checksum_md5
FROM synced_products
