-- uses: stocks_rows, variables_rows, relinked_stocks
SELECT
  r.sheet_row, r.ms, r.region, r.rfmo, r.species, r.area,
  CASE WHEN EXISTS (
    SELECT 1 FROM variables_rows v
    WHERE v.ms IS NOT DISTINCT FROM r.ms AND v.region IS NOT DISTINCT FROM r.region
      AND v.rfmo IS NOT DISTINCT FROM r.rfmo AND v.species IS NOT DISTINCT FROM r.species
      AND v.area IS NOT DISTINCT FROM r.area
  ) THEN 'Y' END AS in_variables
FROM relinked_stocks r
WHERE r.bio_selected = 'Y'
