SELECT id, count(attribute) AS attribute_count,
       max(as_string) FILTER (attribute = 'productType') AS product_type,
       max(as_string) FILTER (attribute = 'origin') AS origin,
       max(as_bigint) FILTER (attribute = 'orbitNumber') AS orbit_number,
       max(as_bigint) FILTER (attribute = 'datatakeID') AS datatake_id,
       max(as_double) FILTER (attribute = 'cloudCover') AS cloud_cover,
       max(as_timestamp) FILTER (attribute = 'processingDate') AS processing_date,
       max(as_boolean) FILTER (attribute = 'sliceProductFlag') AS slice_product_flag,
       max(as_boolean) FILTER (attribute = 'online') AS attr_online
FROM chosen_records LEFT JOIN record_attributes USING (id) GROUP BY id
