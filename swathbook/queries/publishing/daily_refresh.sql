WITH backfilled AS (
    SELECT file_key, platform, sensing_day FROM backfill_run_report JOIN backfill_todo USING (file_key)
    WHERE status = 'built' AND recent
), filled AS (
    FROM built_products SEMI JOIN backfilled USING (file_key) WHERE source = 'landed' AND with_lookup
), new_names AS (
    SELECT platform, sensing_day, name, max(valid_stamp) AS stamp FROM typed_rows WHERE source = 'dump' GROUP BY ALL
), filled_names AS (
    SELECT platform, sensing_day, name, bool_and(odata_found) AS all_found,
           strftime(make_timestamp(epoch_us(max(modification_date))), '%Y-%m-%dT%H:%M:%S.%g')
               IS NOT DISTINCT FROM max(stamp) AS is_kept
    FROM filled JOIN new_names USING (platform, sensing_day, name) GROUP BY platform, sensing_day, name
), refilled AS (
    SELECT b.* FROM built_products b
    LEFT JOIN filled_names n ON n.platform = b.platform AND n.sensing_day = b.sensing_day AND n.name = listed_name
    WHERE source = 'dump' AND is_kept IS NOT TRUE AND with_lookup = coalesce(all_found, true)
), resynced AS (
    SELECT platform, sensing_day FROM backfilled
    INTERSECT SELECT platform, sensing_day FROM snapshot_diff
    INTERSECT SELECT platform, sensing_day FROM dump_files
    EXCEPT SELECT platform, sensing_day FROM refilled WHERE has_bad_time
), others AS (
    SELECT * FROM synced_products WHERE sensing_day >= '20250110'
    UNION ALL BY NAME SELECT *, false AS rebuilt FROM current_products WHERE sensing_day < '20250110'
), stored AS (
    SELECT *, true AS rebuilt FROM (
        FROM filled ANTI JOIN resynced USING (platform, sensing_day)
        UNION ALL FROM refilled SEMI JOIN resynced USING (platform, sensing_day)
        UNION ALL FROM filled SEMI JOIN resynced USING (platform, sensing_day)
            SEMI JOIN (FROM filled_names WHERE is_kept) USING (platform, sensing_day, name)
    )
    UNION ALL BY NAME SELECT * FROM others ANTI JOIN backfilled USING (platform, sensing_day)
), filed AS (
    SELECT *, sensing_day[:4] || '-' || sensing_day[5:6] AS file_month,
           mission || '-' || coalesce((SELECT arg_min(bucket_name, rule_no) FROM bucket_rules
                                       WHERE product_type LIKE like_pattern), 'other') AS dataset
    FROM stored JOIN platforms USING (platform) WHERE regexp_matches(name, exclude_regex) IS NOT TRUE
)
SELECT dataset, file_month, count(*) AS items, count(*) FILTER (rebuilt) AS built_items,
       count(*) FILTER (NOT odata_found) AS csv_only_items, sum(content_length)::BIGINT AS total_bytes,
       max(content_start) AS last_datetime
FROM filed WHERE file_month IN ('2025-01', '2025-02') GROUP BY ALL
