SELECT platform, product_type, datetime, grid_code, list_sort(list(DISTINCT processing_version)) AS versions,
       min(processing_version) AS oldest_version, max(processing_version) AS newest_version,
       count(DISTINCT id) AS products, min(published) AS first_published, max(published) AS last_published
FROM published_items WHERE COLUMNS(['platform', 'product_type', 'datetime', 'processing_version']) IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT processing_version) > 1
