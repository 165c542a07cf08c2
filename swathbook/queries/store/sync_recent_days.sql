WITH failed_years AS (
    SELECT platform, sensing_day[:4] AS sensing_year FROM sync_run_report
    WHERE status = 'failed' AND sensing_day >= '20250110'
), refreshed_days AS (
    SELECT platform, sensing_day FROM dump_files ANTI JOIN failed_years USING (platform, sensing_year)
    WHERE sensing_day >= '20250110'
)
SELECT platform, sensing_day, name, stamp AS modification_date, true AS refreshed
FROM typed_rows SEMI JOIN refreshed_days USING (platform, sensing_day) WHERE source = 'dump'
UNION ALL
SELECT platform, sensing_day, name, modification_date, false
FROM id_snapshot ANTI JOIN refreshed_days USING (platform, sensing_day)
