-- uses: stocks_rows, variables_rows, variables_per_stock
SELECT
  s.sheet_row,
  CASE WHEN s.sheet_row IS NOT NULL THEN s.ms ELSE v.ms END AS ms,
  s.reference_period,
  CASE WHEN s.sheet_row IS NOT NULL THEN s.region ELSE v.region END AS region,
  CASE WHEN s.sheet_row IS NOT NULL THEN s.rfmo ELSE v.rfmo END AS rfmo,
  CASE WHEN s.sheet_row IS NOT NULL THEN s.species ELSE v.species END AS species,
  CASE WHEN s.sheet_row IS NOT NULL THEN s.area ELSE v.area END AS area,
  s.avg_landings_t, s.landings_source, s.eu_tac_pct, s.eu_share_pct, s.eu_source, s.threshold_rule,
  s.regional_agreement, s.length_covered, s.bio_selected, s.comments,
  v.n_var,
  s.sheet_row IS NOT NULL AS in_stocks,
  v.n_var IS NOT NULL AS in_variables
FROM stocks_rows s
FULL OUTER JOIN variables_per_stock v
  ON s.ms IS NOT DISTINCT FROM v.ms AND s.region IS NOT DISTINCT FROM v.region
  AND s.rfmo IS NOT DISTINCT FROM v.rfmo AND s.species IS NOT DISTINCT FROM v.species
  AND s.area IS NOT DISTINCT FROM v.area
