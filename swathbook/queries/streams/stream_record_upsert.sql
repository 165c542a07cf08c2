SELECT id, name, modification_date, content_length, page_id, count(*) OVER (PARTITION BY id) AS deliveries
FROM all_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modification_date DESC NULLS LAST, page_id DESC, element DESC) = 1
