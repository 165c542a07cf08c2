SELECT platform, grid_code, datetime, count(DISTINCT id) AS level1_products, max(id) AS level1_id,
       min(eo_cloud_cover) AS least_cloud_cover
FROM published_items
ANTI JOIN (FROM published_items WHERE dataset = 'sentinel-2-l2a') USING (platform, grid_code, datetime)
WHERE dataset = 'sentinel-2-l1c' AND COLUMNS(['platform', 'grid_code', 'datetime']) IS NOT NULL GROUP BY ALL
