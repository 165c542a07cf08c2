-- Each radar and optical row whose boxes overlap within three days.
SELECT r.id AS radar_id, r.datetime AS radar_datetime, r.published AS radar_published, o.id AS optical_id,
       o.datetime AS optical_datetime, o.published AS optical_published, o.eo_cloud_cover,
       (epoch_us(r.datetime) - epoch_us(o.datetime)) / 3600e6 AS offset_hours
FROM boxed_items r JOIN boxed_items o ON r.xmin < o.xmax AND o.xmin < r.xmax AND r.ymin < o.ymax AND o.ymin < r.ymax
WHERE r.dataset = 'sentinel-1-grd' AND o.dataset = 'sentinel-2-l2a' AND r.id IS NOT NULL AND o.id IS NOT NULL
  AND abs(offset_hours) <= 72
