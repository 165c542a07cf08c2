WITH work AS (
    SELECT platform, sensing_day, bool_and(fate = 'kept') AS unchanged, bool_or(has_bad_time) AS failed,
           count(*) FILTER (fate <> 'dropped') AS rows_after,
           count(*) FILTER (fate <> 'dropped' AND NOT odata_found) AS missing_after
    FROM sync_rows GROUP BY ALL
), statuses AS (
    SELECT d.platform, d.sensing_day, rows_after, missing_after,
           CASE WHEN file_key IS NULL THEN 'gone' WHEN unchanged IS NULL THEN 'no_artifact'
                WHEN unchanged THEN 'unchanged' WHEN failed THEN 'failed' ELSE 'updated' END AS status
    FROM snapshot_diff d LEFT JOIN dump_files USING (platform, sensing_day) LEFT JOIN work USING (platform, sensing_day)
    WHERE EXISTS (FROM dump_files f WHERE f.platform = d.platform AND f.sensing_year = d.sensing_day[:4])
)
SELECT platform, sensing_day, status, if(status = 'updated', rows_after, NULL) AS product_rows,
       if(status = 'updated', missing_after, NULL) AS odata_missing,
       count(*) OVER (PARTITION BY platform, sensing_day[:4], status) AS status_days,
       bool_and(status <> 'failed') OVER (PARTITION BY platform, sensing_day[:4]) AS ids_saved
FROM statuses
