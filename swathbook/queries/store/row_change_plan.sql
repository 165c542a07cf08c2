WITH days AS (
    SELECT platform, sensing_day FROM dump_files INTERSECT SELECT platform, sensing_day FROM day_products
), new_names AS (
    SELECT platform, sensing_day, name, max(valid_stamp) AS new_stamp, true AS in_new
    FROM typed_rows WHERE source = 'dump' AND name IS NOT NULL GROUP BY ALL
), old_names AS (
    SELECT platform, sensing_day, name, bool_and(odata_found) AS all_found,
           strftime(make_timestamp(epoch_us(max(modification_date))), '%Y-%m-%dT%H:%M:%S.%g') AS old_stamp
    FROM current_products WHERE name IS NOT NULL GROUP BY ALL
)
SELECT platform, sensing_day, name,
       CASE WHEN all_found IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
            WHEN old_stamp IS DISTINCT FROM new_stamp THEN 'modified' ELSE 'kept' END AS action,
       old_stamp, new_stamp, action IN ('added', 'modified') AND all_found IS NOT FALSE AS needs_lookup
FROM (FROM old_names FULL JOIN new_names USING (platform, sensing_day, name)) JOIN days USING (platform, sensing_day)
