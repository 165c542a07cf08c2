WITH views AS (
    SELECT * FROM published_items
    WHERE dataset = 'sentinel-2-l2a' AND COLUMNS(['id', 'grid_code', 'datetime', 'eo_cloud_cover']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grid_code, file_month, datetime ORDER BY eo_cloud_cover, id) = 1
)
SELECT grid_code, file_month,
       row_number() OVER (PARTITION BY grid_code, file_month ORDER BY eo_cloud_cover, datetime DESC)::INT AS position,
       id, datetime, eo_cloud_cover
FROM views QUALIFY position <= 3
