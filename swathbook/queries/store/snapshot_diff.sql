WITH new_names AS (
    SELECT platform, sensing_day, name, max(stamp) AS new_stamp, true AS in_new
    FROM typed_rows WHERE source = 'dump' AND name IS NOT NULL GROUP BY ALL
), old_names AS (
    SELECT platform, sensing_day, name, max(modification_date) AS old_stamp, true AS in_old
    FROM id_snapshot WHERE name IS NOT NULL GROUP BY ALL
)
SELECT platform, sensing_day, count(*) FILTER (in_old IS NULL) AS added, count(*) FILTER (in_new IS NULL) AS removed,
       count(*) FILTER (in_old AND in_new AND old_stamp IS DISTINCT FROM new_stamp) AS modified
FROM old_names FULL JOIN new_names USING (platform, sensing_day, name)
GROUP BY ALL HAVING added + removed + modified > 0
