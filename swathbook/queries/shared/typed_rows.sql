-- Listed rows with their values converted.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(COLUMNS('^(content_start|content_end|.*_date)$')),
                                       '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(regexp_replace(trim(COLUMNS('^(content_start|content_end|.*_date)$')),
                                             '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS "\1_at"
    FROM listed_rows
)
SELECT source, file_key, platform, sensing_day, generation, id, name,
       content_start_at AS content_start, content_end_at AS content_end, ingestion_date_at AS ingestion_date,
       modification_date_at AS modification_date,
       (trim(p.ingestion_date) <> '' AND ingestion_date_at IS NULL) IS TRUE AS bad_ingestion_time,
       (trim(p.content_start) <> '' AND content_start_at IS NULL
        OR trim(p.content_end) <> '' AND content_end_at IS NULL
        OR trim(p.modification_date) <> '' AND modification_date_at IS NULL) IS TRUE AS bad_own_time,
       strftime(make_timestamp(epoch_us(modification_date_at)), '%Y-%m-%dT%H:%M:%S.%g') AS valid_stamp,
       coalesce(valid_stamp, CASE WHEN trim(p.modification_date) <> '' THEN p.modification_date END) AS stamp,
       CASE WHEN regexp_full_match(content_length, '[+-]?\d+') THEN TRY_CAST(content_length AS BIGINT) END
           AS content_length,
       CASE WHEN upper(checksum_algorithm) = 'MD5' THEN checksum_value END AS checksum_md5,
       CASE WHEN upper(checksum_algorithm) = 'BLAKE3' THEN checksum_value END AS checksum_blake3,
       's3://' || regexp_replace(nullif(s3_path, ''), '^(s3://|/)', '') AS s3_path
FROM parsed p
