-- Every record of every readable page, with its members converted.
WITH lists AS (
    SELECT page_id, lookup_kind, platform,
           json_extract(CASE WHEN json_valid(json_text) THEN json_text END, '$.value[*]') AS records
    FROM product_pages
), elements AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS element FROM lists
), texts AS (
    SELECT *, record ->> '$.ContentDate.Start' AS content_start_text,
           record ->> '$.ContentDate.End' AS content_end_text,
           record ->> 'OriginDate' AS origin_date_text, record ->> 'PublicationDate' AS publication_date_text,
           record ->> 'ModificationDate' AS modification_date_text, record ->> 'EvictionDate' AS eviction_date_text
    FROM elements WHERE (record ->> 'Id') IS NOT NULL
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(COLUMNS('^(.*)_text$')),
                                       '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(regexp_replace(trim(COLUMNS('^(.*)_text$')), '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
           END AS "\1"
    FROM texts
)
SELECT *, record ->> 'Id' AS id, record ->> 'Name' AS name,
       CASE WHEN regexp_full_match(record ->> 'ContentLength', '[+-]?\d+')
            THEN TRY_CAST(record ->> 'ContentLength' AS BIGINT) END AS content_length,
       's3://' || regexp_replace(nullif(record ->> 'S3Path', ''), '^(s3://|/)', '') AS s3_path,
       list_filter(json_extract(record, '$.Checksum[*]'), lambda c: upper(c ->> 'Algorithm') = 'MD5')[1]
               ->> 'Value' AS checksum_md5,
       list_filter(json_extract(record, '$.Attributes[*]'), lambda a: (a ->> 'Name') = 'productType')[-1]
               ->> 'Value' AS product_type,
       len(list_filter([content_start_text, content_end_text, origin_date_text, publication_date_text,
                        modification_date_text, eviction_date_text], lambda t: trim(t) <> ''))
           > list_count([content_start, content_end, origin_date, publication_date, modification_date, eviction_date])
           AS has_bad_time
FROM parsed
