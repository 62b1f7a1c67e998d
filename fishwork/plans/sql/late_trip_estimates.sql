WITH RECURSIVE trips AS (
  SELECT CASE WHEN t.harbour_ocean_code = 1 THEN 'ICCAT' WHEN t.harbour_ocean_code = 2 THEN 'IOTC'
              WHEN t.harbour_ocean_code IS NULL AND t.harbour_name IN ('POBRA DO CARAMINAL', 'RIBEIRA') THEN 'ICCAT'
              WHEN t.harbour_ocean_code IS NULL AND t.harbour_name = 'DUBAI' THEN 'IOTC' ELSE 'error' END AS rfmo,
         v.simple_type_code AS vessel_type_code, year(t.landing_date) AS y,
         greatest(year(t.recorded_at) - year(t.landing_date), 0) AS delay, year(t.recorded_at) > 2023 AS later
  FROM landing_trips t JOIN logbook_vessels v USING (vessel_id)
  WHERE v.flag_country_code IN (1, 41) AND v.simple_type_code IN (1, 2) AND year(t.landing_date) BETWEEN 2015 AND 2023
),
growth AS (
  SELECT g.rfmo, g.vessel_type_code, d.d,
         coalesce(count(*) FILTER (y <= 2022 - d.d AND delay <= d.d + 1) / nullif(count(*) FILTER (y <= 2022 - d.d AND delay <= d.d), 0), 1.0) AS f
  FROM trips g, range(0, 8) d(d) GROUP BY ALL
),
known AS (
  SELECT g.rfmo, g.vessel_type_code, y.y, count(*) FILTER (g.y = y.y AND delay <= 2023 - y.y) AS known_trips,
         count(*) FILTER (g.y = y.y AND later) AS later_trips
  FROM trips g, range(2015, 2024) y(y) GROUP BY ALL
),
raised AS (
  SELECT rfmo, vessel_type_code, y, 2023 - y AS d, CAST(known_trips AS DOUBLE) AS estimate FROM known
  UNION ALL
  SELECT r.rfmo, r.vessel_type_code, r.y, r.d + 1, r.estimate * g.f FROM raised r JOIN growth g USING (rfmo, vessel_type_code, d)
)
SELECT k.rfmo, k.vessel_type_code, CAST(k.y AS INTEGER) AS landing_year, k.known_trips, r.estimate AS estimated_trips, k.later_trips
FROM known k JOIN raised r ON r.rfmo = k.rfmo AND r.vessel_type_code = k.vessel_type_code AND r.y = k.y AND r.d = 8
