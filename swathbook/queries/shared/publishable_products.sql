-- The current rows that are published, with their monthly file.
SELECT c.*, mission, sensing_day[:4] || '-' || sensing_day[5:6] AS file_month,
       mission || '-' || coalesce((SELECT arg_min(bucket_name, rule_no) FROM bucket_rules
                                   WHERE c.product_type LIKE like_pattern), 'other') AS dataset
FROM current_products c JOIN platforms p ON p.platform = c.platform
WHERE regexp_matches(name, exclude_regex) IS NOT TRUE
