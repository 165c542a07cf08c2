WITH timed AS (
    FROM published_items
    WHERE id IS NOT NULL AND platform IS NOT NULL AND datetime IS NOT NULL AND end_datetime IS NOT NULL
), orbits AS (
    SELECT *, list_position(['AUX_POEORB', 'AUX_MOEORB', 'AUX_RESORB', 'AUX_PREORB'], product_type) AS grade
    FROM timed WHERE dataset = 'sentinel-1-aux' AND grade > 0
)
SELECT s.id AS scene_id, first(o.id ORDER BY grade, o.published DESC NULLS LAST, o.id DESC) AS orbit_id,
       first(o.product_type ORDER BY grade) AS orbit_type, count(DISTINCT o.id) AS candidates
FROM timed s LEFT JOIN orbits o
  ON o.platform = s.platform AND o.datetime <= s.datetime AND o.end_datetime >= s.end_datetime
WHERE s.dataset IN ('sentinel-1-slc', 'sentinel-1-grd') GROUP BY s.id
