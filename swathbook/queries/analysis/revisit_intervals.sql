SELECT *, row_number() OVER tile AS view_no, lag(datetime) OVER tile AS previous_datetime,
       (epoch_us(datetime) - epoch_us(previous_datetime)) / 86400e6 AS interval_days
FROM (
    SELECT DISTINCT grid_code, datetime FROM published_items
    WHERE dataset = 'sentinel-2-l2a' AND eo_cloud_cover < 10 AND grid_code IS NOT NULL AND datetime IS NOT NULL
)
WINDOW tile AS (PARTITION BY grid_code ORDER BY datetime)
