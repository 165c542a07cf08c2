WITH views AS (
    SELECT DISTINCT grid_code, datetime FROM published_items
    WHERE dataset = 'sentinel-2-l2a' AND grid_code IS NOT NULL AND datetime IS NOT NULL
)
SELECT grid_code, count(*) AS views, count(view_no) AS clear_views, min(c.datetime) AS first_clear,
       max(c.datetime) AS last_clear, median(interval_days) AS median_wait_days, max(interval_days) AS longest_wait_days
FROM views LEFT JOIN revisit_intervals c USING (grid_code, datetime) GROUP BY grid_code
