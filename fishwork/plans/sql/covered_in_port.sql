-- uses: port_length_samples, port_length_totals
SELECT
  ocean_code,
  CASE ocean_code WHEN 1 THEN 'ICCAT' WHEN 2 THEN 'IOTC' ELSE 'error' END AS rfmo,
  specie_name AS species
FROM port_length_totals
GROUP BY ocean_code, specie_name
HAVING count(DISTINCT landing_year) >= 3
