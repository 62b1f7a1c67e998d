-- uses: renamed_catches, eu_species_totals
SELECT
  e.rfmo,
  e.species,
  CAST(e.national_tonnes AS DOUBLE) / 3 AS avg_tonnes
FROM eu_species_totals e
WHERE EXISTS (
  SELECT 1 FROM renamed_catches r WHERE r.national AND r.rfmo = e.rfmo AND r.species = e.species
)
