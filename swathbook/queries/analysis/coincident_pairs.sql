SELECT radar_id, optical_id, min(abs(offset_hours)) AS hours_apart
FROM radar_optical_overlaps WHERE abs(offset_hours) <= 24 GROUP BY ALL
