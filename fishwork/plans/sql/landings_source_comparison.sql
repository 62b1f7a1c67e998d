-- uses: landings_detail, catch_statistics_ingest
SELECT
  year, rfmo, species,
  CAST(coalesce(sum(tonnes) FILTER (WHERE logbook), 0) AS DECIMAL(38, 4)) AS logbook_t,
  CAST(coalesce(sum(tonnes) FILTER (WHERE NOT logbook), 0) AS DECIMAL(38, 4)) AS statistics_t,
  CAST(coalesce(sum(CASE WHEN logbook THEN tonnes ELSE -tonnes END), 0) AS DECIMAL(38, 4)) AS difference_t,
  count(*) FILTER (WHERE logbook AND tonnes IS NULL) AS logbook_unknown,
  count(*) FILTER (WHERE NOT logbook AND tonnes IS NULL) AS statistics_unknown
FROM (
  SELECT year, rfmo, logbook, tonnes,
    CASE
      WHEN rfmo = 'error' THEN name
      WHEN name = 'Makaira nigricans' THEN 'Makaira nigricans (or mazara)'
      WHEN name = 'Carcharhinidae' THEN 'Carcharhinus spp.'
      WHEN rfmo = 'IOTC' AND name = 'Carcharhinus falciformis' THEN 'Carcharhinus falciformes'
      WHEN rfmo = 'ICCAT' AND name = 'Mobulidae' THEN 'Mobula spp.'
      ELSE name
    END AS species
  FROM (
    SELECT landing_year AS year, specie_name AS name, weight_t AS tonnes, true AS logbook,
      CASE
        WHEN ocean_code = 1 OR (ocean_code IS NULL AND label1 IN ('POBRA DO CARAMINAL', 'RIBEIRA')) THEN 'ICCAT'
        WHEN ocean_code = 2 OR (ocean_code IS NULL AND label1 = 'DUBAI') THEN 'IOTC'
        ELSE 'error'
      END AS rfmo
    FROM landings_detail
    UNION ALL BY NAME
    SELECT year, species AS name, tonnes, false AS logbook, rfmo
    FROM catch_statistics_ingest
    WHERE (rfmo = 'ICCAT' AND starts_with(fleet, 'EU.FRA')) OR (rfmo = 'IOTC' AND starts_with(fleet, 'EU.FRANCE'))
  )
)
GROUP BY year, rfmo, species
