-- uses: port_length_samples
SELECT
  landing_year,
  ocean_code,
  specie_name,
  CAST(CASE WHEN count(count) = count(*) THEN sum(count) END AS BIGINT) AS n_measured
FROM port_length_samples
GROUP BY landing_year, ocean_code, specie_name
