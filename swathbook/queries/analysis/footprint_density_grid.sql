SELECT dataset, x::INT AS cell_x, y::INT AS cell_y, count(*) AS items, count(DISTINCT file_month) AS months,
       max(datetime) AS last_datetime
FROM boxed_items
JOIN range(-180, 180, 5) west(x) ON xmin < x + 5 AND x < xmax
JOIN range(-90, 90, 5) south(y) ON ymin < y + 5 AND y < ymax
GROUP BY ALL
