SELECT
  vessel_id,
  CASE
    WHEN length_m < 10 THEN 'VL0810'
    WHEN length_m >= 10 AND length_m < 12 THEN 'VL1012'
    WHEN length_m >= 12 AND length_m < 18 THEN 'VL1218'
    ELSE 'VL1824'
  END AS vessel_length
FROM observer_vessels
