SELECT platform, sensing_day[:4] AS sensing_year, sensing_day, name,
       strftime(make_timestamp(epoch_us(modification_date)), '%Y-%m-%dT%H:%M:%S.%g') AS modification_date
FROM publishable_products JOIN platforms USING (platform) WHERE sensing_day >= coalesce(launch_day, '')
