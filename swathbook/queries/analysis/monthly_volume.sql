SELECT dataset, file_month, count(*) AS items, count(*) - count(assets.product.file_size) AS unsized_items,
       count(*) FILTER (NOT odata_found) AS csv_only_items,
       coalesce(sum(assets.product.file_size), 0)::BIGINT AS total_bytes,
       max(assets.product.file_size) AS largest_bytes,
       (sum(total_bytes) OVER (PARTITION BY dataset ORDER BY file_month))::BIGINT AS cumulative_bytes
FROM published_items GROUP BY dataset, file_month
