SELECT platform, sensing_day[:4] AS sensing_year, count(file_key) AS files,
       count(added) FILTER (file_key IS NOT NULL) AS days_to_check, count(added) FILTER (file_key IS NULL) AS gone_days,
       coalesce(sum(added), 0)::BIGINT AS added, coalesce(sum(removed), 0)::BIGINT AS removed,
       coalesce(sum(modified), 0)::BIGINT AS modified
FROM dump_files FULL JOIN snapshot_diff USING (platform, sensing_day) GROUP BY 1, 2 HAVING files > 0
