WITH instants AS (
    SELECT sat_relative_orbit, sar_instrument_mode, floor((xmin + xmax) / 2)::INT AS cell_x,
           floor((ymin + ymax) / 2)::INT AS cell_y, datetime, min(id) AS id
    FROM boxed_items
    WHERE dataset = 'sentinel-1-slc'
      AND COLUMNS(['id', 'datetime', 'sat_relative_orbit', 'sar_instrument_mode']) IS NOT NULL
    GROUP BY ALL
)
SELECT sat_relative_orbit, sar_instrument_mode, cell_x, cell_y, row_number() OVER (stack ORDER BY datetime) AS position,
       id, datetime, count(*) OVER stack AS stack_size, lag(id) OVER (stack ORDER BY datetime) AS previous_id,
       (epoch_us(datetime) - epoch_us(lag(datetime) OVER (stack ORDER BY datetime))) / 86400e6 AS baseline_days
FROM instants WINDOW stack AS (PARTITION BY sat_relative_orbit, sar_instrument_mode, cell_x, cell_y)
