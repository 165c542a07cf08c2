SELECT id, page_id, name, record ->> 'ContentType' AS content_type, content_length,
       TRY_CAST(record ->> 'Online' AS BOOLEAN) AS online, content_start, content_end, origin_date, publication_date,
       modification_date, checksum_md5,
       list_filter(json_extract(record, '$.Checksum[*]'), lambda c: upper(c ->> 'Algorithm') = 'BLAKE3')[1] ->> 'Value'
           AS checksum_blake3,
       list_filter(json_extract(record, '$.Assets[*]'), lambda a: (a ->> 'Type') = 'QUICKLOOK')[1] ->> 'DownloadLink'
           AS quicklook_url,
       s3_path
FROM chosen_records
