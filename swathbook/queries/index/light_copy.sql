SELECT id, datetime, grid_code, eo_cloud_cover, bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax
FROM published_items WHERE dataset = 'sentinel-2-l2a'
