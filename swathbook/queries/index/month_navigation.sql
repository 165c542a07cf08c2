SELECT f.dataset, f.file_month,
       coalesce(max(o.file_month) FILTER (o.file_month < f.file_month), f.file_month) AS previous_month,
       coalesce(min(o.file_month) FILTER (o.file_month > f.file_month), f.file_month) AS next_month,
       max(o.file_month) AS newest_month,
       greatest((f.file_month[:4]::INT - previous_month[:4]::INT) * 12
                + f.file_month[6:]::INT - previous_month[6:]::INT - 1, 0) AS months_skipped
FROM data_files f JOIN data_files o USING (dataset, listing) WHERE listing = 'current' GROUP BY f.dataset, f.file_month
