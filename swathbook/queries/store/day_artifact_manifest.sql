SELECT platform, sensing_day, generation, count(*) AS product_rows, count(*) FILTER (odata_found) AS odata_found,
       count(*) FILTER (NOT odata_found) AS odata_missing, count(*) - count(geometry) AS no_geometry,
       list_transform(list_sort(list_distinct(list(hex(geometry)[3:4]))),
                      lambda t: MAP {'01': 'Point', '03': 'Polygon', '06': 'MultiPolygon'}[t]) AS geometry_types,
       min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
FROM current_products GROUP BY platform, sensing_day, generation
