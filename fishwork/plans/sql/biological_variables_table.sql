-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts, filled_sample_counts, variable_means, rename_notes
SELECT
  'FRA' AS ms,
  '2022-2024' AS implementation_years,
  'Other regions' AS region,
  m.rfmo,
  m.species,
  'All areas' AS area,
  m.variable AS biological_variable,
  '' AS end_user_request,
  'SciObsAtSea' AS observation_type,
  'Commercial fishing trip' AS scheme_type,
  'SciObsAtSea_Commercial fishing trip' AS scheme_id,
  '' AS planned,
  '' AS n_to_sample,
  'N' AS regional_plan,
  coalesce(n.note, '') AS comments,
  m.mean_individuals,
  printf('%.15g', m.mean_individuals) AS mean_text
FROM variable_means m
LEFT JOIN rename_notes n ON n.rfmo = m.rfmo AND n.species = m.species
WHERE EXISTS (
  SELECT 1 FROM stock_template s
  WHERE s.region = 'Other regions' AND s.area = 'All areas' AND s.rfmo = m.rfmo AND s.species = m.species
)
ORDER BY m.rfmo, m.species, m.variable
