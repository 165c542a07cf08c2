SELECT file_key, id,
       CASE WHEN lookup_kind IS NOT NULL THEN lookup_kind
            WHEN regexp_full_match(id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'missing'
            ELSE 'invalid_id' END AS found_by,
       page_id
FROM catalogue_csv_scan LEFT JOIN chosen_records USING (id)
