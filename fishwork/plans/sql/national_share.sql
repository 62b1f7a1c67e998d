-- uses: renamed_catches, eu_species_totals
SELECT
  e.rfmo,
  e.species,
  CASE
    WHEN e.national_tonnes IS NULL OR e.eu_tonnes IS NULL OR e.eu_tonnes = 0 THEN NULL
    ELSE 100 * CAST(e.national_tonnes AS DOUBLE) / CAST(e.eu_tonnes AS DOUBLE)
  END AS share_pct
FROM eu_species_totals e
WHERE EXISTS (
  SELECT 1 FROM renamed_catches r WHERE r.national AND r.rfmo = e.rfmo AND r.species = e.species
)
