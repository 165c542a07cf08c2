SELECT platform,
       max(greatest(datetime, end_datetime)) OVER (
           PARTITION BY platform ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       datetime AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM published_items WHERE platform IS NOT NULL AND datetime IS NOT NULL AND NOT ends_with(dataset, '-aux')
QUALIFY gap_hours > 24
