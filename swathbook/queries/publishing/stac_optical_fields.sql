SELECT platform AS source_platform, sensing_day, id AS source_id, round(cloud_cover * 100) / 100 AS eo_cloud_cover,
       'MGRS-' || tile_id AS grid_code, if(starts_with(product_type, 'S2MSI'), 10, NULL) AS gsd,
       product_group_id AS datatake_id, datastrip_id, operational_mode AS instrument_mode
FROM publishable_products WHERE mission = 'sentinel-2'
UNION ALL
SELECT platform, sensing_day, id, cloud_cover, NULL, NULL, NULL, NULL, NULL
FROM publishable_products WHERE mission = 'sentinel-3'
