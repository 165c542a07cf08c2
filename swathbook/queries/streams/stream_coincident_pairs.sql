SELECT DISTINCT radar_id, radar_datetime, optical_id, optical_datetime FROM radar_optical_overlaps
WHERE abs(offset_hours) <= 24 AND eo_cloud_cover < 20
  AND epoch_us(radar_published) - epoch_us(radar_datetime) BETWEEN 0 AND 31 * 86400e6
  AND epoch_us(optical_published) - epoch_us(optical_datetime) BETWEEN 0 AND 31 * 86400e6
