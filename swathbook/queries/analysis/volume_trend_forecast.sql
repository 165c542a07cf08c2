WITH numbered AS (
    SELECT dataset, file_month[:4]::INT * 12 + file_month[6:]::INT - 1 AS month_no, assets.product.file_size AS size
    FROM published_items
), calendar AS (
    SELECT unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM numbered
), volumes AS (
    SELECT dataset, c.month_no, coalesce(sum(size) FILTER (n.month_no = c.month_no), 0)::DOUBLE AS volume
    FROM numbered n, calendar c GROUP BY ALL
), lines AS (
    SELECT dataset, if(count(*) > 1, regr_slope(volume, month_no), 0) AS slope_bytes, avg(volume) AS mean_volume,
           avg(month_no) AS mean_month, unnest(generate_series(max(month_no) + 1, max(month_no) + 6)) AS ahead
    FROM volumes GROUP BY dataset
)
SELECT dataset, printf('%04d-%02d', ahead // 12, ahead % 12 + 1) AS forecast_month, slope_bytes,
       greatest(mean_volume + slope_bytes * (ahead - mean_month), 0) AS forecast_bytes
FROM lines
