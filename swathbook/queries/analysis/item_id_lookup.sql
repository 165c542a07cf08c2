WITH wanted AS (
    SELECT search_id, dataset, item_id, nullif(regexp_extract(item_id, '_\d{8}T\d{6}'), '') AS place,
           place[2:5] || '-' || place[6:7] AS id_month
    FROM searches WHERE kind = 'id'
)
SELECT search_id, id_month, count(id) FILTER (file_month = id_month) AS matches,
       count(id) - matches AS matches_elsewhere, min(datetime) FILTER (file_month = id_month) AS datetime,
       min(assets.product.href) FILTER (file_month = id_month) AS href
FROM wanted w LEFT JOIN published_items i ON i.dataset = w.dataset AND id = item_id GROUP BY search_id, id_month
