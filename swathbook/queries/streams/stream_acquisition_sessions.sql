WITH slices AS (
    SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (
                  PARTITION BY platform, sat_absolute_orbit ORDER BY datetime) > 60e6 AS opens
    FROM published_items
    WHERE dataset = 'sentinel-1-grd' AND COLUMNS(['platform', 'sat_absolute_orbit', 'datetime']) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY platform, sat_absolute_orbit ORDER BY datetime) AS session_no
    FROM slices
)
SELECT platform, sat_absolute_orbit, min(datetime) AS session_start, max(datetime) AS last_start,
       max(end_datetime) AS session_end, count(*) AS items
FROM numbered GROUP BY platform, sat_absolute_orbit, session_no
