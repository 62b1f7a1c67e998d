WITH names AS (
  SELECT DISTINCT rfmo, species FROM catch_statistics WHERE rfmo IN ('ICCAT', 'IOTC')
), renamed AS (
  SELECT
    rfmo,
    species,
    CASE
      WHEN species = 'Makaira nigricans' THEN 'Makaira nigricans (or mazara)'
      WHEN species = 'Carcharhinidae' THEN 'Carcharhinus spp.'
      WHEN rfmo = 'IOTC' AND species = 'Carcharhinus falciformis' THEN 'Carcharhinus falciformes'
      WHEN rfmo = 'ICCAT' AND species = 'Mobulidae' THEN 'Mobula spp.'
      ELSE species
    END AS template_species
  FROM names
)
SELECT
  rfmo,
  species,
  template_species,
  CASE WHEN template_species <> species THEN 'Identified by "' || species || '" in our national database' ELSE '' END AS comment
FROM renamed
