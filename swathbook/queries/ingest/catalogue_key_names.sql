SELECT DISTINCT file_key, regexp_replace(split_part(file_key, '/', -1), '(?i)\.csv$', '') AS stem,
       platform IS NOT NULL AS valid, platform, sensing_day, generation, platform || '_' || sensing_day AS day_tag,
       platform || '/' || sensing_day[:4] || '/' || sensing_day[5:6] AS day_dir,
       if(valid, file_key[:-5] || '.parquet', NULL) AS artifact_path, mission,
       if(valid, before_launch, NULL) AS before_launch
FROM catalogue_files
