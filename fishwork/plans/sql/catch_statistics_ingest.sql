-- EU catches of ICCAT and IOTC in the reference years, one row per input row.
SELECT record_id, rfmo, year, fleet, species, tonnes
FROM catch_statistics
WHERE rfmo IN ('ICCAT', 'IOTC')
  AND year IN (2018, 2019, 2020)
  AND starts_with(fleet, 'EU.')
