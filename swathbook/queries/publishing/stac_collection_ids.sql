WITH slugs AS (
    SELECT *, lower(regexp_replace(trim(product_type[if(mission = 'sentinel-3', 6, 5):], '_'), '_+', '-', 'g')) AS slug
    FROM publishable_products
), derived AS (
    SELECT *, mission || '-' || CASE
        WHEN mission = 'sentinel-1' THEN CASE
            WHEN product_type LIKE '%GRD%' THEN 'grd' WHEN product_type LIKE 'WV_SLC%' THEN 'slc-wv'
            WHEN product_type LIKE '%SLC%' THEN 'slc' WHEN product_type LIKE 'WV_OCN%' THEN 'ocn-wv'
            WHEN product_type LIKE '%OCN%' THEN 'ocn' WHEN product_type LIKE '%ETA%' THEN 'etad' END
        WHEN mission = 'sentinel-2' THEN MAP {'S2MSI1C': 'l1c', 'S2MSI2A': 'l2a'}[product_type]
        WHEN mission = 'sentinel-3' AND regexp_matches(product_type, '^.._\d_') THEN
            MAP {'OL': 'olci', 'SL': 'sl', 'SR': 'sr', 'SY': 'syn'}[product_type[:2]] || '-' || product_type[4] || '-'
            || slug || '-' || MAP {'NR': 'nrt', 'NT': 'ntc', 'ST': 'stc'}[timeliness]
        WHEN mission = 'sentinel-5p' AND product_type[:4] IN ('L1B_', 'L2__') THEN
            'l' || product_type[2] || '-' || slug || '-' || lower(processing_mode)
        END AS derived_id
    FROM slugs
)
SELECT platform AS source_platform, sensing_day, id AS source_id, dataset,
       coalesce(u.collection, dataset) AS collection, u.collection IS NULL AS fallback
FROM derived LEFT JOIN upstream_collections u ON u.collection = derived_id
