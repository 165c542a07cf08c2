-- The distinct tags that name a platform and day; a day tag has no generation.
SELECT DISTINCT tag, split_part(tag, '_', 1) AS platform, split_part(tag, '_', 2) AS sensing_day,
       nullif(split_part(tag, '_', 5), '') AS generation
FROM registry_tags WHERE regexp_full_match(tag, 'S\d[A-Z0-9]*_\d{8}(_EO_catalogue_\d{8})?')
