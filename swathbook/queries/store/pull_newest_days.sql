WITH followed AS (
    SELECT * FROM day_tags
    QUALIFY row_number() OVER (PARTITION BY platform, sensing_day ORDER BY generation DESC NULLS FIRST) = 1
), resolved AS (
    SELECT platform, sensing_day, tag,
           coalesce(t.generation, (SELECT max(generation) FROM day_products d
                                   WHERE d.platform = t.platform AND d.sensing_day = t.sensing_day)) AS generation
    FROM followed t
)
SELECT *,
       platform || '/' || sensing_day[:4] || '/' || sensing_day[5:6] || '/' || platform || '_' || sensing_day
           || '_EO_catalogue_' || generation || '.parquet' AS relative_path,
       (SELECT count(*) FROM day_products d
        WHERE d.platform = r.platform AND d.sensing_day = r.sensing_day AND d.generation = r.generation)
           AS product_rows,
       row_number() OVER (ORDER BY sensing_day, platform) AS position
FROM resolved r
