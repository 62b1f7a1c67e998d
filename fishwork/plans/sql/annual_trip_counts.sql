-- uses: landing_trips_extract, trip_rfmo_assignment
WITH frame AS (
  SELECT * FROM trip_rfmo_assignment WHERE vessel_type_code IN (1, 2)
), groups AS (
  SELECT DISTINCT rfmo, vessel_type_code FROM frame
), years AS (
  SELECT unnest([2018, 2019, 2020]) AS year
)
SELECT
  g.rfmo,
  g.vessel_type_code,
  y.year,
  (SELECT count(*) FROM frame f WHERE f.rfmo = g.rfmo AND f.vessel_type_code = g.vessel_type_code AND f.landing_year = y.year) AS n_trips
FROM groups g CROSS JOIN years y
