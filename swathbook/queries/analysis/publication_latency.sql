WITH latencies AS (
    SELECT dataset, product_timeliness, (epoch_us(published) - epoch_us(end_datetime)) / 3600e6 AS hours,
           MAP {'PT3H': 3, 'PT12H': 12, 'PT24H': 24, 'PT48H': 48, 'P1M': 720}[product_timeliness] AS promised
    FROM published_items WHERE hours IS NOT NULL
)
SELECT dataset, product_timeliness, count(*) AS items, list_sort(list(hours))[(items + 1) // 2] AS median_hours,
       list_sort(list(hours))[(19 * items + 19) // 20] AS p95_hours, max(hours) AS max_hours,
       sum((hours > promised)::INT)::BIGINT AS late_items
FROM latencies GROUP BY dataset, product_timeliness
