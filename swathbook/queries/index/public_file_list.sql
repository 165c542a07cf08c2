SELECT 'https://data.example/' || object_key AS url, replace(dataset, '-', '_') AS view_name, file_month, size_bytes,
       coalesce(etag, '') AS etag, last_modified, row_number() OVER (ORDER BY dataset, file_month) AS position,
       concat_ws(chr(9), url, size_bytes, coalesce(etag, ''),
                 replace(strftime(make_timestamp(epoch_us(last_modified)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                         '.000000', '')) AS tsv_line
FROM data_files WHERE listing = 'current'
