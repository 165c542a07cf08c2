WITH newest AS (
    SELECT * FROM catalogue_files WHERE source = 'dump' AND platform IS NOT NULL
    QUALIFY generation = max(generation) OVER (PARTITION BY platform, sensing_day)
), places AS (
    SELECT DISTINCT name, platform, sensing_day, before_launch, regexp_matches(name, exclude_regex) IS TRUE AS excluded
    FROM catalogue_rows JOIN newest USING (file_key) WHERE id <> '' AND name IS NOT NULL
)
SELECT name, count(*) AS places, list_sort(list(DISTINCT platform)) AS platforms, min(sensing_day) AS first_day,
       max(sensing_day) AS last_day, count(*) FILTER (before_launch) AS before_launch_places,
       bool_or(excluded) AS excluded
FROM places GROUP BY name HAVING count(*) > 1
