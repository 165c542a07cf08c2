-- The last entry of each attribute name of each chosen record, with its value converted to every type.
WITH entries AS (
    SELECT id, platform, unnest(json_extract(record, '$.Attributes[*]')) AS entry,
           generate_subscripts(json_extract(record, '$.Attributes[*]'), 1) AS entry_no
    FROM chosen_records
), lasts AS (
    SELECT id, platform, entry ->> 'Name' AS attribute, entry ->> 'Value' AS text,
           json_type(entry -> 'Value') = 'DOUBLE' AS is_fraction, entry ->> 'ValueType' AS value_type
    FROM entries WHERE (entry ->> 'Name') <> ''
    QUALIFY row_number() OVER (PARTITION BY id, attribute ORDER BY entry_no DESC) = 1
)
SELECT id, platform, attribute, text AS as_string, lower(text) = 'true' AS as_boolean,
       CASE value_type WHEN 'Integer' THEN 'bigint' WHEN 'Double' THEN 'double' WHEN 'Boolean' THEN 'boolean'
                       WHEN 'DateTimeOffset' THEN 'timestamp' ELSE 'string' END AS declared_type,
       CASE WHEN is_fraction THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(text, '[+-]?\d+') THEN TRY_CAST(text AS BIGINT) END AS as_bigint,
       TRY_CAST(text AS DOUBLE) AS as_double,
       CASE WHEN regexp_full_match(trim(text), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(regexp_replace(trim(text), '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS as_timestamp
FROM lasts
