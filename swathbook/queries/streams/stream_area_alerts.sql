SELECT DISTINCT search_id, id, datetime, dataset
FROM area_time_search JOIN searches USING (search_id) WHERE id IS NOT NULL
