WITH wanted AS (
    SELECT mission, sensing_day[:4] || '-' || sensing_day[5:6] AS file_month
    FROM sync_run_report JOIN platforms USING (platform)
    UNION SELECT mission, unnest(['2025-01', '2025-02']) FROM platforms
), filed AS (
    SELECT *, sensing_day[:4] || '-' || sensing_day[5:6] AS file_month,
           mission || '-' || coalesce((SELECT arg_min(bucket_name, rule_no) FROM bucket_rules
                                       WHERE product_type LIKE like_pattern), 'other') AS dataset
    FROM synced_products JOIN platforms USING (platform) WHERE regexp_matches(name, exclude_regex) IS NOT TRUE
)
SELECT dataset, file_month, count(*) AS items, count(*) FILTER (rebuilt) AS built_items,
       count(*) FILTER (NOT odata_found) AS csv_only_items, sum(content_length)::BIGINT AS total_bytes,
       max(modification_date) AS last_updated
FROM filed JOIN wanted USING (mission, file_month) GROUP BY ALL
