SELECT id, attribute, data_type,
       if(data_type = 'string', as_string, NULL) AS string_value,
       if(data_type = 'bigint', as_bigint, NULL) AS bigint_value,
       if(data_type = 'double', as_double, NULL) AS double_value,
       if(data_type = 'boolean', as_boolean, NULL) AS boolean_value,
       if(data_type = 'timestamp', as_timestamp, NULL) AS timestamp_value
FROM record_attributes JOIN attribute_type_registry USING (platform, attribute)
