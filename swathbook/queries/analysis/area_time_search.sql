SELECT search_id, id, datetime, grid_code, sat_orbit_state, eo_cloud_cover, assets.product.href AS href
FROM searches s JOIN published_items i ON i.dataset = s.dataset AND datetime >= time_from AND datetime < time_to
    AND bbox.xmin < s.xmax AND bbox.xmax > s.xmin AND bbox.ymin < s.ymax AND bbox.ymax > s.ymin
WHERE kind = 'area' AND (max_cloud IS NULL OR eo_cloud_cover < max_cloud)
