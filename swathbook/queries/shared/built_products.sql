-- Each listed row as a product, once with its record looked up and once without.
SELECT l.source, l.file_key, l.platform, l.sensing_day, l.generation, l.id, l.name AS listed_name, with_lookup,
       r.id IS NOT NULL AS odata_found,
       if(odata_found, r.name, l.name) AS name,
       if(odata_found, r.content_start, l.content_start) AS content_start,
       if(odata_found, r.content_end, l.content_end) AS content_end,
       if(odata_found, r.content_length, l.content_length) AS content_length,
       l.ingestion_date,
       if(odata_found, r.modification_date, l.modification_date) AS modification_date,
       coalesce(r.s3_path, l.s3_path) AS s3_path,
       if(odata_found, r.checksum_md5, l.checksum_md5) AS checksum_md5,
       r.product_type,
       bad_ingestion_time OR if(odata_found, r.has_bad_time, bad_own_time) AS has_bad_time
FROM (SELECT *, unnest([true, false]) AS with_lookup FROM typed_rows) l
LEFT JOIN chosen_records r ON r.id = if(with_lookup, l.id, NULL)
