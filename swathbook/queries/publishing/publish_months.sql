SELECT dataset, file_month, dataset || '.parquet/' || file_month || '.parquet' AS object_key, count(*) AS items,
       count(DISTINCT (platform, sensing_day)) AS source_days, min(content_start) AS first_datetime,
       max(content_start) AS last_datetime, sum(content_length)::BIGINT AS total_bytes,
       list_sort(list_distinct(list(MAP {'01': 'Point', '03': 'Polygon', '06': 'MultiPolygon'}[hex(geometry)[3:4]])))
           AS geometry_types,
       min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
FROM publishable_products GROUP BY dataset, file_month
