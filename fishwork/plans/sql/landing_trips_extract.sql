SELECT
  t.trip_id,
  CAST(year(t.landing_date) AS INTEGER) AS landing_year,
  t.harbour_ocean_code AS ocean_code,
  t.harbour_name,
  v.simple_type_code AS vessel_type_code,
  v.simple_type_label AS vessel_type_name
FROM landing_trips t
JOIN logbook_vessels v ON t.vessel_id = v.vessel_id
WHERE year(t.landing_date) IN (2018, 2019, 2020)
  AND v.flag_country_code IN (1, 41)
  AND v.simple_type_code IS NOT NULL
