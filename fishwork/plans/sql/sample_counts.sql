-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts
WITH merged AS (
  SELECT sampling_year AS year, ocean_code, specie_name, variable, n FROM seine_variable_counts
  UNION ALL
  SELECT year, ocean_code, specie_name, variable, n FROM longline_variable_counts
)
SELECT
  year,
  'Other regions' AS region,
  ocean_code,
  specie_name,
  variable,
  CAST(CASE WHEN count(n) = count(*) THEN sum(n) END AS BIGINT) AS n
FROM merged
GROUP BY year, ocean_code, specie_name, variable
