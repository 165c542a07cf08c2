WITH promises(mission, code, duration) AS (
    VALUES ('sentinel-1', 'NRT-3h', 'PT3H'), ('sentinel-1', 'Fast-24h', 'PT24H'), ('sentinel-2', 'NRT', 'PT24H'),
           ('sentinel-3', 'NR', 'PT3H'), ('sentinel-3', 'NT', 'P1M'), ('sentinel-3', 'ST', 'PT48H'),
           ('sentinel-5p', 'OFFL', 'PT12H'), ('sentinel-5p', 'NRTI', 'PT3H')
)
SELECT platform AS source_platform, sensing_day, id AS source_id,
       if(ends_with(product_type, '-COG'), product_type[:-5], product_type) AS product_type,
       duration AS product_timeliness, code AS timeliness_category
FROM publishable_products p LEFT JOIN promises t ON t.mission = p.mission AND code = CASE p.mission
    WHEN 'sentinel-2' THEN if(starts_with(product_type, 'S2MSI'), 'NRT', NULL)
    WHEN 'sentinel-5p' THEN processing_mode ELSE timeliness END
