-- The current files of the dump.
SELECT *, sensing_day[:4] AS sensing_year FROM catalogue_files WHERE source = 'dump' AND skip_reason IS NULL
