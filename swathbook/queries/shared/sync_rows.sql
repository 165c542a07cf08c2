-- For each day that a sync checks: its stored rows, each kept or dropped, and the rows to be built.
WITH checked AS (
    SELECT platform, sensing_day FROM snapshot_diff
    INTERSECT SELECT platform, sensing_day FROM dump_files
    INTERSECT SELECT platform, sensing_day FROM day_products
)
SELECT c.platform, c.sensing_day, id, c.name, odata_found, content_start, content_length, modification_date, s3_path,
       checksum_md5, product_type, if(action = 'kept', 'kept', 'dropped') AS fate, false AS has_bad_time
FROM current_products c JOIN checked USING (platform, sensing_day)
LEFT JOIN row_change_plan p ON p.platform = c.platform AND p.sensing_day = c.sensing_day AND p.name = c.name
UNION ALL
SELECT b.platform, b.sensing_day, id, b.name, odata_found, content_start, content_length, modification_date, s3_path,
       checksum_md5, product_type, 'built', has_bad_time
FROM built_products b JOIN checked USING (platform, sensing_day)
LEFT JOIN row_change_plan p ON p.platform = b.platform AND p.sensing_day = b.sensing_day AND p.name = listed_name
WHERE source = 'dump' AND action IS DISTINCT FROM 'kept' AND with_lookup = coalesce(needs_lookup, true)
