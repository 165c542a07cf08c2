-- The record that counts for each id.
SELECT * FROM all_records
WHERE lookup_kind = 'day'
   OR lookup_kind = 'id' AND regexp_full_match(id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lookup_kind = 'day' DESC, page_id DESC, element DESC) = 1
