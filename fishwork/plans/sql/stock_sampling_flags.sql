-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts, filled_sample_counts, variable_means, covered_at_sea, port_length_samples, port_length_totals, covered_in_port, length_coverage
SELECT
  s.template_row,
  s.region,
  s.rfmo,
  s.species,
  s.area,
  CASE WHEN EXISTS (
    SELECT 1 FROM length_coverage c WHERE c.region = s.region AND c.rfmo = s.rfmo AND c.species = s.species
  ) THEN 'Y' ELSE 'N' END AS length_covered,
  CASE WHEN s.region = 'Other regions' AND EXISTS (
    SELECT 1 FROM variable_means m WHERE m.rfmo = s.rfmo AND m.species = s.species
  ) THEN 'Y' ELSE 'N' END AS bio_selected
FROM stock_template s
