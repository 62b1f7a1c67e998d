SELECT DISTINCT
  CAST(year(t.landing_date) AS INTEGER) AS landing_year,
  v.vessel_name
FROM landing_trips t
JOIN logbook_vessels v ON t.vessel_id = v.vessel_id
WHERE v.simple_type_code = 1
  AND year(t.landing_date) IN (2018, 2019, 2020, 2021)
  AND v.flag_country_code IN (1, 41)
