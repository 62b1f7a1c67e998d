-- uses: landing_trips_extract, trip_rfmo_assignment
SELECT
  year,
  rfmo,
  coalesce(f.n, 0) AS fleet_trips,
  coalesce(o.n, 0) AS observed_trips,
  100.0::DOUBLE * coalesce(o.n, 0) / nullif(f.n, 0) AS coverage_pct
FROM (
  SELECT landing_year AS year, rfmo, count(*) AS n
  FROM trip_rfmo_assignment
  WHERE vessel_type_code = 1
  GROUP BY ALL
) f
FULL JOIN (
  SELECT
    CAST(year(end_date) AS INTEGER) AS year,
    CASE ocean_code WHEN 1 THEN 'ICCAT' WHEN 2 THEN 'IOTC' ELSE 'error' END AS rfmo,
    count(*) AS n
  FROM observer_trips
  WHERE gear = 'seine' AND program_code = '5' AND year(end_date) BETWEEN 2018 AND 2020
    AND (ocean_code IS NOT NULL OR ocean_label IS NOT NULL)
    AND vessel_id IN (
      SELECT vessel_id FROM observer_vessels
      WHERE vessel_type_code IN ('4', '5', '6') AND status = 1 AND fleet_country IN (1, 41)
    )
  GROUP BY ALL
) o USING (year, rfmo)
