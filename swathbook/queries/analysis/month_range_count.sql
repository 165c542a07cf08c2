WITH wanted AS (
    SELECT DISTINCT dataset, unnest(['2024-01', '2024-02', '2024-03', '2024-04', '2024-05', '2024-06']) AS file_month
    FROM published_items
)
SELECT w.dataset, w.file_month, count(i.dataset) AS items,
       (sum(items) OVER (PARTITION BY w.dataset))::BIGINT AS range_items
FROM wanted w LEFT JOIN published_items i USING (dataset, file_month) GROUP BY w.dataset, w.file_month
