-- uses: landing_trips_extract, trip_rfmo_assignment, annual_trip_counts
SELECT
  rfmo,
  avg(n_trips) AS avg_psu,
  CASE vessel_type_code WHEN 1 THEN 'PS' WHEN 2 THEN 'BB' ELSE 'error' END AS vessel_type
FROM annual_trip_counts
GROUP BY rfmo, vessel_type_code
