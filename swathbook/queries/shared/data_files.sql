-- The monthly files of both bucket listings.
SELECT * REPLACE (trim(etag, '"') AS etag), split_part(object_key, '/', 1)[:-9] AS dataset,
       split_part(object_key, '/', 2)[:7] AS file_month
FROM bucket_objects WHERE regexp_full_match(object_key, '[^/]+\.parquet/\d{4}-\d\d\.parquet')
