-- uses: renamed_catches
SELECT
  rfmo,
  species,
  CAST(CASE WHEN count(tonnes) = count(*) THEN sum(tonnes) END AS DECIMAL(38, 4)) AS eu_tonnes,
  CAST(CASE
    WHEN count(*) FILTER (WHERE national) = 0 THEN NULL
    WHEN count(tonnes) FILTER (WHERE national) = count(*) FILTER (WHERE national)
      THEN sum(tonnes) FILTER (WHERE national)
  END AS DECIMAL(38, 4)) AS national_tonnes
FROM renamed_catches
GROUP BY rfmo, species
