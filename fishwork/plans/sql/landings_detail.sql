SELECT
  l.lot_id,
  CAST(year(t.landing_date) AS INTEGER) AS landing_year,
  t.harbour_ocean_code AS ocean_code,
  t.harbour_name AS label1,
  l.species_code AS specie_code,
  l.species_name AS specie_name,
  l.weight_t
FROM landing_lots l
JOIN landing_trips t ON l.trip_id = t.trip_id
JOIN logbook_vessels v ON t.vessel_id = v.vessel_id
WHERE year(t.landing_date) IN (2018, 2019, 2020)
  AND v.flag_country_code IN (1, 41)
ORDER BY landing_year, specie_code, specie_name, lot_id
