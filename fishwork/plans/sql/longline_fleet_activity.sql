-- uses: longline_vessel_length_classes
SELECT
  CAST(year(end_date) AS INTEGER) AS end_date,
  vessel_length,
  CAST(count(DISTINCT TRY_CAST(vessel_code AS BIGINT)) AS INTEGER) AS number_vessels,
  count(*) AS number_trips
FROM observer_trips
JOIN observer_vessels USING (vessel_id)
JOIN longline_vessel_length_classes USING (vessel_id)
WHERE gear = 'longline' AND year(end_date) BETWEEN 2017 AND 2019
  AND vessel_type_code IN ('7', '13') AND status = 1 AND fleet_country IN (1, 41)
GROUP BY ALL
