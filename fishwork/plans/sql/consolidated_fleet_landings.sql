-- uses: renamed_catches
SELECT
  rfmo,
  species,
  fleet,
  CAST(CASE WHEN count(tonnes) = count(*) THEN sum(tonnes) END AS DECIMAL(38, 4)) AS tonnes
FROM (
  SELECT
    rfmo,
    species,
    CASE WHEN national THEN (CASE rfmo WHEN 'ICCAT' THEN 'EU.FRA_total' ELSE 'EU.FRANCE_total' END) ELSE fleet END AS fleet,
    tonnes
  FROM renamed_catches
)
GROUP BY rfmo, species, fleet
