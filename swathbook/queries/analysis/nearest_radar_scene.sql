WITH clouded AS (
    SELECT DISTINCT id AS optical_id FROM boxed_items
    WHERE dataset = 'sentinel-2-l2a' AND eo_cloud_cover >= 80 AND id IS NOT NULL AND datetime IS NOT NULL
)
SELECT optical_id, radar_id, offset_hours
FROM clouded LEFT JOIN (FROM radar_optical_overlaps WHERE eo_cloud_cover >= 80) USING (optical_id)
QUALIFY row_number() OVER (PARTITION BY optical_id ORDER BY abs(offset_hours), offset_hours, radar_id) = 1
