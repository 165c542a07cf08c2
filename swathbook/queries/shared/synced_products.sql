-- The store after a full sync.
WITH updated AS (
    SELECT platform, sensing_day, generation FROM sync_run_report JOIN dump_files USING (platform, sensing_day)
    WHERE status = 'updated'
)
SELECT *, fate = 'built' AS rebuilt FROM sync_rows JOIN updated USING (platform, sensing_day) WHERE fate <> 'dropped'
UNION ALL BY NAME
SELECT *, false AS rebuilt FROM current_products ANTI JOIN updated USING (platform, sensing_day)
