-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts, port_length_samples, port_length_totals, landing_trips_extract, trip_rfmo_assignment
SELECT 'sample_counts' AS source, CAST(count(*) FILTER (WHERE ocean_code IS NULL OR ocean_code NOT IN (1, 2)) AS BIGINT) AS n_error FROM sample_counts
UNION ALL
SELECT 'port_length_totals', CAST(count(*) FILTER (WHERE ocean_code IS NULL OR ocean_code NOT IN (1, 2)) AS BIGINT) FROM port_length_totals
UNION ALL
SELECT 'landing_trips', CAST(count(*) FILTER (WHERE rfmo = 'error') AS BIGINT) FROM trip_rfmo_assignment
