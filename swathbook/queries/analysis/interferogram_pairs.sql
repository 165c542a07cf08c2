WITH pairs AS (
    SELECT a.id AS first_id, b.id AS second_id, (epoch_us(b.datetime) - epoch_us(a.datetime)) / 86400e6 AS days,
           (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin)) * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin))
               AS shared,
           least(a.area, b.area) AS smaller
    FROM interferometry_scenes a JOIN interferometry_scenes b USING (sat_relative_orbit, sar_instrument_mode)
    WHERE a.id <> b.id AND a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
)
SELECT first_id, second_id, min(days) AS baseline_days, max(shared / smaller) AS overlap_share
FROM pairs WHERE days BETWEEN 1 AND 25 AND smaller > 0 AND shared >= smaller / 2 GROUP BY ALL
