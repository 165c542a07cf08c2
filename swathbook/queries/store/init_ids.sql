SELECT platform, sensing_day[:4] AS sensing_year, sensing_day, name, stamp AS modification_date
FROM typed_rows SEMI JOIN day_tags USING (platform, sensing_day, generation) WHERE source = 'dump'
