SELECT
  CAST(year(s.route_date) AS INTEGER) AS sampling_year,
  t.ocean_code,
  s.species_fao AS specie_code,
  s.species_name AS specie_name,
  CAST(round(s.length_cm) AS INTEGER) AS length,
  s.weight_kg AS weight,
  s.count,
  s.sex
FROM seine_lengths s
JOIN observer_trips t ON s.trip_id = t.trip_id
JOIN observer_vessels v ON t.vessel_id = v.vessel_id
WHERE s.sample_kind = 'nontarget'
  AND year(s.route_date) IN (2018, 2019, 2020)
  AND t.ocean_code IS NOT NULL
  AND v.fleet_country IN (1, 41)
