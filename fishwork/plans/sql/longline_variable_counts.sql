-- uses: longline_samples, longline_catch_profiles
WITH grouped AS (
  SELECT
    setting_end_year AS year, ocean_code, specie_name,
    count(*) FILTER (WHERE count IS NULL) AS null_all,
    count(*) FILTER (WHERE count IS NULL AND valid_sex) AS null_sex,
    count(*) FILTER (WHERE count IS NULL AND has_maturity) AS null_maturity,
    coalesce(sum(count), 0) AS length_n,
    coalesce(sum(count * n_weights), 0) AS weight_n,
    coalesce(sum(count) FILTER (WHERE valid_sex), 0) AS sex_n,
    coalesce(sum(count) FILTER (WHERE has_maturity), 0) AS maturity_n
  FROM longline_catch_profiles
  WHERE setting_end_year IS NOT NULL AND ocean_code IS NOT NULL AND specie_name IS NOT NULL
  GROUP BY setting_end_year, ocean_code, specie_name
)
SELECT year, ocean_code, specie_name, 'Length' AS variable, CAST(CASE WHEN null_all = 0 THEN length_n END AS BIGINT) AS n FROM grouped
UNION ALL SELECT year, ocean_code, specie_name, 'Weight', CAST(CASE WHEN null_all = 0 THEN weight_n END AS BIGINT) FROM grouped
UNION ALL SELECT year, ocean_code, specie_name, 'Sex', CAST(CASE WHEN null_sex = 0 THEN sex_n END AS BIGINT) FROM grouped
UNION ALL SELECT year, ocean_code, specie_name, 'Maturity', CAST(CASE WHEN null_maturity = 0 THEN maturity_n END AS BIGINT) FROM grouped
UNION ALL SELECT year, ocean_code, specie_name, 'Age', CAST(0 AS BIGINT) FROM grouped
UNION ALL SELECT year, ocean_code, specie_name, 'Fecundity', CAST(0 AS BIGINT) FROM grouped
