SELECT
  CAST(year(t.landing_date) AS INTEGER) AS landing_year,
  t.harbour_ocean_code AS ocean_code,
  p.species_code AS specie_code,
  p.species_name AS specie_name,
  p.length_class,
  p.number AS count
FROM port_lengths p
JOIN landing_trips t ON p.trip_id = t.trip_id
JOIN logbook_vessels v ON t.vessel_id = v.vessel_id
WHERE v.flag_country_code IN (1, 41)
  AND year(t.landing_date) IN (2018, 2019, 2020)
  AND t.harbour_ocean_code IS NOT NULL
