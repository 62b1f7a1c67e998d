-- uses: landing_trips_extract
SELECT
  trip_id,
  landing_year,
  CASE
    WHEN ocean_code = 1 THEN 'ICCAT'
    WHEN ocean_code = 2 THEN 'IOTC'
    WHEN ocean_code IS NULL AND harbour_name IN ('POBRA DO CARAMINAL', 'RIBEIRA') THEN 'ICCAT'
    WHEN ocean_code IS NULL AND harbour_name = 'DUBAI' THEN 'IOTC'
    ELSE 'error'
  END AS rfmo,
  vessel_type_code
FROM landing_trips_extract
