-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts
SELECT
  ocean_code,
  CASE ocean_code WHEN 1 THEN 'ICCAT' WHEN 2 THEN 'IOTC' ELSE 'error' END AS rfmo,
  specie_name AS species
FROM sample_counts
WHERE variable = 'Length'
GROUP BY ocean_code, specie_name
HAVING count(DISTINCT year) >= 3
