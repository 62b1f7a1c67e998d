-- uses: consolidated_fleet_landings
WITH totals AS (
  SELECT rfmo, species, CASE WHEN count(tonnes) = count(*) THEN sum(tonnes) END AS total
  FROM consolidated_fleet_landings
  GROUP BY rfmo, species
)
SELECT
  f.rfmo,
  f.species,
  f.fleet,
  CASE
    WHEN f.tonnes IS NULL OR t.total IS NULL OR t.total = 0 THEN NULL
    ELSE 100 * CAST(f.tonnes AS DOUBLE) / CAST(t.total AS DOUBLE)
  END AS share_pct
FROM consolidated_fleet_landings f
JOIN totals t ON f.rfmo = t.rfmo AND f.species = t.species
