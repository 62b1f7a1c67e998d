-- uses: longline_samples
SELECT
  catch_id,
  any_value(setting_end_year) AS setting_end_year,
  any_value(ocean_code) AS ocean_code,
  any_value(specie_name) AS specie_name,
  any_value(count) AS count,
  CAST(count(DISTINCT weight) AS BIGINT) AS n_weights,
  bool_or(size IS NOT NULL) AS has_size,
  coalesce(bool_or(sex IN ('Male', 'Female', 'Juvenile')), false) AS valid_sex,
  bool_or(maturity IS NOT NULL) AS has_maturity
FROM longline_samples
WHERE size IS NOT NULL OR weight IS NOT NULL OR sex IS NOT NULL OR maturity IS NOT NULL
GROUP BY catch_id
