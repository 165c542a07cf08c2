WITH folders AS (
    SELECT collection, dataset, sum(items) AS items, min(first_datetime) AS first_datetime,
           max(last_datetime) AS last_datetime, list(file_month ORDER BY file_month) AS months
    FROM collection_scan GROUP BY collection, dataset
), totals AS (
    SELECT collection AS id, sum(items)::BIGINT AS items, min(first_datetime) AS first_datetime,
           max(last_datetime) AS last_datetime,
           '{' || string_agg(to_json(dataset) || ':' || to_json(months), ',' ORDER BY dataset) || '}' AS files_json
    FROM folders GROUP BY collection
), titled AS (
    SELECT * REPLACE (
        CASE WHEN collection IS NOT NULL OR NOT contains(id, '-') THEN coalesce(title, id)
             ELSE replace(regexp_replace(id, '-[^-]*$', ''), 'sentinel', 'Sentinel') || ' '
                  || upper(split_part(id, '-', -1)) END AS title)
    FROM totals LEFT JOIN upstream_collections ON collection = id
)
SELECT id AS collection, t.collection IS NOT NULL AS upstream, title,
       coalesce(description, title || ' products of the catalogue.') AS description,
       if(upstream, license, 'other') AS license, items, first_datetime, last_datetime, files_json
FROM titled t
