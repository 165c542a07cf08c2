SELECT platform AS source_platform, sensing_day, id AS source_id,
       if(mission = 'sentinel-1' AND contains(product_type, 'ETA'), 'L1',
          'L' || nullif(regexp_extract(product_type, MAP {'sentinel-1': '_(\d)S', 'sentinel-2': 'MSI(\d)',
              'sentinel-3': '^[A-Z]{2}_(\d)_', 'sentinel-5p': '^L(\d)'}[mission], 1), '')) AS processing_level,
       processing_date AS processing_datetime,
       nullif(nullif(coalesce(processing_center, if(mission = 'sentinel-2', origin, NULL)), ''), '[]')
           AS processing_facility,
       CASE WHEN mission = 'sentinel-1' AND regexp_matches(processor_version, '^0\d\d\.') THEN processor_version[2:]
            WHEN mission = 'sentinel-5p' AND regexp_full_match(processor_version, '\d{6}')
                THEN array_to_string(regexp_extract_all(processor_version, '..'), '.')
            ELSE processor_version END AS processing_version,
       if(processing_version IS NULL, NULL, processor_name) AS software_name,
       if(processor_name IS NULL, NULL, processing_version) AS software_version
FROM publishable_products
