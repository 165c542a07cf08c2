SELECT object_key, dataset, file_month,
       CASE WHEN p.listing IS NULL THEN 'added' WHEN c.listing IS NULL THEN 'removed' ELSE 'changed' END AS status,
       p.etag AS old_etag, c.etag AS new_etag, coalesce(c.size_bytes, 0) AS fetch_bytes
FROM (FROM data_files WHERE listing = 'previous') p
FULL JOIN (FROM data_files WHERE listing = 'current') c USING (object_key, dataset, file_month)
WHERE p.listing IS NULL OR c.listing IS NULL OR p.etag IS DISTINCT FROM c.etag
