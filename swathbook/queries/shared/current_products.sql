-- The stored rows of each day's highest generation.
SELECT * FROM day_products QUALIFY generation = max(generation) OVER (PARTITION BY platform, sensing_day)
