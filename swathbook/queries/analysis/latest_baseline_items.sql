SELECT platform, product_type, datetime, grid_code, id, processing_version, published,
       count(DISTINCT id) OVER acquisition - (id IS NOT NULL)::INT AS superseded
FROM published_items WHERE COLUMNS(['platform', 'product_type', 'datetime']) IS NOT NULL
WINDOW acquisition AS (PARTITION BY platform, product_type, datetime, grid_code)
QUALIFY row_number() OVER (
    acquisition ORDER BY processing_version DESC NULLS LAST, published DESC NULLS LAST, id DESC NULLS LAST) = 1
