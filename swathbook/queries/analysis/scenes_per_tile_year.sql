SELECT grid_code, year(make_timestamp(epoch_us(datetime)))::INT AS sensing_year, count(*) AS scenes
FROM published_items WHERE dataset = 'sentinel-2-l2a' AND eo_cloud_cover < 10 GROUP BY ALL
