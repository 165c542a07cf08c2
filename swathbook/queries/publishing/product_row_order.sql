SELECT *, row_number() OVER (PARTITION BY dataset, file_month ORDER BY sensing_day, platform, day_position)
              AS month_position
FROM (
    SELECT platform, sensing_day, id, dataset, file_month,
           row_number() OVER (PARTITION BY platform, sensing_day
                              ORDER BY content_start NULLS LAST, coalesce(name, ''), id) AS day_position
    FROM publishable_products
)
