-- The radar scenes that can form interferograms.
SELECT *, (xmax - xmin) * (ymax - ymin) AS area FROM boxed_items
WHERE dataset = 'sentinel-1-slc' AND xmax - xmin <= 180
  AND COLUMNS(['id', 'datetime', 'sat_relative_orbit', 'sar_instrument_mode']) IS NOT NULL
