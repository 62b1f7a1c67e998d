-- EU catches of the period with template species names and a national flag.
-- uses: catch_statistics_ingest
SELECT
  rfmo,
  CASE
    WHEN species = 'Makaira nigricans' THEN 'Makaira nigricans (or mazara)'
    WHEN species = 'Carcharhinidae' THEN 'Carcharhinus spp.'
    WHEN rfmo = 'IOTC' AND species = 'Carcharhinus falciformis' THEN 'Carcharhinus falciformes'
    WHEN rfmo = 'ICCAT' AND species = 'Mobulidae' THEN 'Mobula spp.'
    ELSE species
  END AS species,
  fleet,
  tonnes,
  (rfmo = 'ICCAT' AND starts_with(fleet, 'EU.FRA')) OR (rfmo = 'IOTC' AND starts_with(fleet, 'EU.FRANCE')) AS national
FROM catch_statistics_ingest
