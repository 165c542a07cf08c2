SELECT dataset, replace(dataset, '-', '_') AS view_name, count(*) AS items, count(DISTINCT file_month) AS months,
       min(file_month) AS first_month, max(file_month) AS last_month, count(collection) AS with_collection,
       count(eo_cloud_cover) AS with_cloud_cover, count(sar_polarizations) AS with_polarizations
FROM published_items GROUP BY dataset
