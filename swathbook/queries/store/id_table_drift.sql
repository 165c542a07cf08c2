WITH stored AS (
    SELECT platform, sensing_day, name, max(modification_date) AS stored_stamp, true AS is_stored
    FROM ids_from_store WHERE name IS NOT NULL GROUP BY ALL
), saved AS (
    SELECT platform, sensing_day, name, max(modification_date) AS saved_stamp, true AS is_saved
    FROM id_snapshot WHERE name IS NOT NULL GROUP BY ALL
)
SELECT platform, sensing_day, count(*) FILTER (is_saved IS NULL) AS only_in_store,
       count(*) FILTER (is_stored IS NULL) AS only_in_ids,
       count(*) FILTER (is_stored AND is_saved AND stored_stamp IS DISTINCT FROM saved_stamp) AS other_stamp
FROM stored FULL JOIN saved USING (platform, sensing_day, name)
GROUP BY ALL HAVING only_in_store + only_in_ids + other_stamp > 0
