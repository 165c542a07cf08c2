-- Each file key of the landed pieces and of the dump, with what its name says and why it is not current.
WITH keys AS (
    SELECT 'landed' AS source, file_key FROM landed_csv UNION SELECT 'dump', file_key FROM catalogue_rows
), parts AS (
    SELECT *, regexp_extract(split_part(file_key, '/', -1),
                             '^(S\d[A-Z0-9]*)_(\d{8})_EO_catalogue_(\d{8})\.[cC][sS][vV]$', ['p', 'd', 'g']) AS part
    FROM keys
), named AS (
    SELECT source, file_key, nullif(part.p, '') AS platform, nullif(part.d, '') AS sensing_day,
           nullif(part.g, '') AS generation
    FROM parts
)
SELECT n.*, mission, exclude_regex, coalesce(sensing_day < launch_day, false) AS before_launch,
       CASE WHEN n.platform IS NULL THEN 'bad_name'
            WHEN mission IS NULL THEN 'unknown_platform'
            WHEN sensing_day < launch_day THEN 'before_launch'
            WHEN row_number() OVER (PARTITION BY source, n.platform, sensing_day
                                    ORDER BY generation DESC, file_key DESC) > 1 THEN 'superseded'
       END AS skip_reason
FROM named n LEFT JOIN platforms p ON p.platform = n.platform
