WITH changed AS (
    SELECT mission, sensing_day[:4] || '-' || sensing_day[5:6] AS file_month
    FROM snapshot_diff JOIN platforms USING (platform)
    UNION SELECT mission, unnest(['2025-01', '2025-02']) FROM platforms
), wanted AS (
    FROM changed
    INTERSECT
    SELECT mission, sensing_day[:4] || '-' || sensing_day[5:6] FROM day_products JOIN platforms USING (platform)
), sides AS (
    SELECT mission, dataset, file_month, true AS is_row FROM publishable_products
    UNION ALL
    SELECT regexp_replace(dataset, '-[^-]*$', ''), dataset, file_month, false FROM data_files WHERE listing = 'current'
)
SELECT dataset, file_month,
       CASE WHEN bool_and(is_row) THEN 'created' WHEN bool_or(is_row) THEN 'replaced' ELSE 'removed' END AS action,
       if(file_month IN ('2025-01', '2025-02'), 'open', 'changed') AS reason, count(*) FILTER (is_row) AS items
FROM sides JOIN wanted USING (mission, file_month) GROUP BY dataset, file_month
