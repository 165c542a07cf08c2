WITH RECURSIVE tiles AS (
    SELECT file_month, grid_code, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM boxed_items b
    WHERE dataset = 'sentinel-2-l2a' AND eo_cloud_cover < 10 AND grid_code IS NOT NULL AND b.xmax - b.xmin <= 180
    GROUP BY ALL
), neighbours AS (
    SELECT file_month, a.grid_code AS tile, b.grid_code AS neighbour FROM tiles a JOIN tiles b USING (file_month)
    WHERE a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
), reached AS (
    SELECT file_month, grid_code, grid_code AS tile FROM tiles
    UNION SELECT file_month, grid_code, neighbour FROM reached JOIN neighbours USING (file_month, tile)
)
SELECT file_month, grid_code, min(tile) AS region_id, count(*) AS region_tiles FROM reached GROUP BY ALL
