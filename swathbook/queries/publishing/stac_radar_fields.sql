SELECT platform AS source_platform, sensing_day, id AS source_id, operational_mode AS instrument_mode,
       if(operational_mode IS NULL, NULL, 'C') AS frequency_band,
       if(operational_mode IS NULL, NULL, 5.405::DOUBLE) AS center_frequency,
       if(operational_mode IS NULL, NULL, 'right') AS observation_direction,
       string_split(polarisation_channels, '&') AS polarizations,
       make_timestamptz(epoch_us(content_start) - round_even(start_time_from_ascending_node, 0)::BIGINT * 1000)
           AS anx_datetime,
       CASE WHEN regexp_matches(swath_identifier, '\d') AND regexp_matches(product_type, 'GRD|RAW') IS NOT TRUE
            THEN regexp_split_to_array(lower(trim(swath_identifier)), '[ ,]+') END AS beam_ids,
       datatake_id::VARCHAR AS datatake_id, instrument_configuration_id
FROM publishable_products WHERE mission = 'sentinel-1'
