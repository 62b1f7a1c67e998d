-- uses: seine_target_samples, seine_bycatch_samples, seine_variable_counts, longline_samples, longline_catch_profiles, longline_variable_counts, sample_counts
WITH observed AS (
  SELECT year, ocean_code, specie_name, variable, n FROM sample_counts WHERE variable <> 'Length'
), pairs AS (
  SELECT DISTINCT ocean_code, specie_name FROM observed
), variables AS (
  SELECT unnest(['Age', 'Fecundity', 'Maturity', 'Sex', 'Weight']) AS variable
), years AS (
  SELECT unnest([2018, 2019, 2020]) AS year
), group_years AS (
  SELECT ocean_code, specie_name, variable, count(DISTINCT year) AS n_years
  FROM observed GROUP BY ocean_code, specie_name, variable
), candidates AS (
  SELECT y.year, p.ocean_code, p.specie_name, v.variable
  FROM pairs p CROSS JOIN variables v CROSS JOIN years y
)
SELECT year, ocean_code, specie_name, variable, n FROM observed
UNION ALL
SELECT c.year, c.ocean_code, c.specie_name, c.variable, CAST(0 AS BIGINT) AS n
FROM candidates c
LEFT JOIN group_years g
  ON g.ocean_code = c.ocean_code AND g.specie_name = c.specie_name AND g.variable = c.variable
WHERE coalesce(g.n_years, 0) <> 3
  AND NOT EXISTS (
    SELECT 1 FROM observed o
    WHERE o.ocean_code = c.ocean_code AND o.specie_name = c.specie_name
      AND o.variable = c.variable AND o.year = c.year
  )
