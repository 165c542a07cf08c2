WITH outcomes AS (
    SELECT platform, file_key,
           CASE WHEN skip_reason IS NOT NULL THEN skip_reason
                WHEN coalesce(id, '') = '' THEN 'no_id'
                WHEN line_id > min(line_id) OVER (PARTITION BY file_key, id) THEN 'repeated_id'
                WHEN regexp_matches(name, exclude_regex) THEN 'excluded'
                ELSE 'listed' END AS outcome
    FROM catalogue_rows JOIN catalogue_files USING (file_key) WHERE source = 'dump'
)
SELECT platform, outcome, count(*) AS line_count, count(DISTINCT file_key) AS files FROM outcomes GROUP BY ALL
