WITH totals AS (
    SELECT dataset, min(file_month) AS first_month, max(file_month) AS last_month, count(*) AS files,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM data_files WHERE listing = 'current' GROUP BY dataset
)
SELECT dataset, replace(dataset, '-', '_') AS name, regexp_replace(dataset, '-[^-]*$', '') AS mission,
       if(contains(dataset, '-'), split_part(dataset, '-', -1), NULL) AS bucket_name, first_month, last_month, files,
       total_bytes, 'https://data.example/' || dataset || '.parquet/' AS folder_url,
       CASE WHEN total_bytes < 1024 THEN total_bytes || ' B'
            WHEN total_bytes < 1024 ^ 2 THEN printf('%.1f KB', total_bytes / 1024)
            WHEN total_bytes < 1024 ^ 3 THEN printf('%.1f MB', total_bytes / 1024 ^ 2)
            WHEN total_bytes < 1024 ^ 4 THEN printf('%.1f GB', total_bytes / 1024 ^ 3)
            ELSE printf('%.1f TB', total_bytes / 1024 ^ 4) END AS size_text
FROM totals
