-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts, covered_at_sea, port_length_samples, port_length_totals, covered_in_port
SELECT DISTINCT 'Other regions' AS region, rfmo, species
FROM (
  SELECT rfmo, species FROM covered_at_sea
  UNION ALL
  SELECT rfmo, species FROM covered_in_port
)
