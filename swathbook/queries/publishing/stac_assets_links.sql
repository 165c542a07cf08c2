SELECT platform AS source_platform, sensing_day, id AS source_id,
       's3://' || regexp_replace(s3_path, '^(s3://|/)', '') AS product_href, content_length AS product_file_size,
       'Product' AS product_title, 'application/x-directory' AS product_media_type, ['data'] AS product_roles,
       quicklook_url AS thumbnail_href, if(quicklook_url IS NULL, NULL, 'Quicklook') AS thumbnail_title,
       if(quicklook_url IS NULL, NULL, 'image/jpeg') AS thumbnail_media_type,
       if(quicklook_url IS NULL, NULL, ['thumbnail']) AS thumbnail_roles, 'via' AS link_rel,
       'application/json' AS link_media_type, printf('https://catalogue.example/odata/v1/Products(%s)', id) AS link_href
FROM publishable_products
