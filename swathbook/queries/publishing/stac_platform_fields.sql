WITH named AS (
    SELECT *, nullif(lower(platform_short_name || coalesce(platform_serial_identifier, '')), '') AS satellite
    FROM publishable_products
)
SELECT platform AS source_platform, sensing_day, id AS source_id, lower(platform_short_name) AS constellation,
       satellite AS platform, (SELECT max(designator) FROM platforms WHERE stac_name = satellite) AS designator,
       CASE mission WHEN 'sentinel-1' THEN ['sar'] WHEN 'sentinel-2' THEN ['msi'] WHEN 'sentinel-5p' THEN ['tropomi']
            WHEN 'sentinel-3' THEN if(product_type[:3] = 'SY_', ['olci', 'slstr'], [lower(instrument_short_name)])
       END AS instruments,
       lower(orbit_direction) AS sat_orbit_state, orbit_number AS sat_absolute_orbit,
       relative_orbit_number AS sat_relative_orbit, cycle_number AS sat_orbit_cycle
FROM named
