SELECT platform, sensing_day, arg_max(tag, generation) AS source_tag, max(generation) AS generation,
       platform || '_' || sensing_day AS new_tag, count(*) AS legacy_tags,
       row_number() OVER (ORDER BY sensing_day, platform) AS position
FROM day_tags t GROUP BY platform, sensing_day HAVING count(t.generation) = count(*)
