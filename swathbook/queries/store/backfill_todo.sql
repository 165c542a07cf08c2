SELECT file_key, platform, sensing_day, generation,
       row_number() OVER (ORDER BY sensing_day, platform) AS position,
       row_number() OVER (ORDER BY sensing_day DESC, platform DESC) AS position_desc,
       sensing_day >= '20250110' AS recent,
       (SELECT count(*) FROM landed_csv l WHERE l.file_key = f.file_key) AS pieces
FROM catalogue_files f ANTI JOIN day_tags USING (platform, sensing_day)
WHERE source = 'landed' AND skip_reason IS NULL
