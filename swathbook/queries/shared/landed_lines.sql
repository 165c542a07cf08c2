-- The lines of the landed pieces, each read by its piece's header.
WITH pieces AS (
    SELECT piece_id, file_key, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM landed_csv
), lines AS (
    SELECT piece_id, file_key, string_split(lines[1], ';') AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM pieces
), split AS (
    SELECT *, list_transform(
                  regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                  lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM lines WHERE line_no > 1 AND line <> ''
)
SELECT piece_id, row_number() OVER (ORDER BY piece_id, line_no) AS line_id, file_key,
       fields[list_position(header, 'Id')] AS id,
       fields[list_position(header, 'Name')] AS name,
       fields[list_position(header, 'ContentLength')] AS content_length,
       fields[list_position(header, 'IngestionDate')] AS ingestion_date,
       fields[list_position(header, 'ContentDate:Start')] AS content_start,
       fields[list_position(header, 'ContentDate:End')] AS content_end,
       fields[list_position(header, 'ModificationDate')] AS modification_date,
       fields[list_position(header, 'Checksum:Algorithm')] AS checksum_algorithm,
       fields[list_position(header, 'Checksum:Value')] AS checksum_value,
       fields[list_position(header, 'S3Path')] AS s3_path,
       fields[list_position(header, 'Bbox')] AS bbox_wkt
FROM split
