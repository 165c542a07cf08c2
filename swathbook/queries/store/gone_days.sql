SELECT platform, sensing_day, count(DISTINCT name) AS snapshot_names,
       (SELECT count(*) FROM current_products c WHERE c.platform = s.platform AND c.sensing_day = s.sensing_day)
           AS stored_rows
FROM id_snapshot s ANTI JOIN dump_files USING (platform, sensing_day)
WHERE name IS NOT NULL AND EXISTS (FROM dump_files f WHERE f.platform = s.platform AND sensing_year = s.sensing_day[:4])
GROUP BY platform, sensing_day
