SELECT platform, attribute,
       if(attribute IN ('id', 'name', 'odata_found', 'content_start', 'content_end', 'content_type', 'content_length',
                        'ingestion_date', 'origin_date', 'publication_date', 'modification_date', 'eviction_date',
                        'online', 's3_path', 'checksum_md5', 'checksum_blake3', 'quicklook_url', 'checksum_json',
                        'attributes_json', 'assets_json', 'locations_json', 'geometry', 'bbox'),
          'attr_' || attribute, attribute) AS column_name,
       if(count(DISTINCT declared_type) > 1, 'string', min(declared_type)) AS data_type,
       count(DISTINCT declared_type) > 1 AS conflict, count(*) AS records
FROM record_attributes GROUP BY platform, attribute
