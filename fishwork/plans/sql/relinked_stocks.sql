-- uses: stocks_rows, variables_rows
SELECT
  s.sheet_row, s.ms, s.reference_period, s.region, s.rfmo, s.species, s.area, s.avg_landings_t,
  s.landings_source, s.eu_tac_pct, s.eu_share_pct, s.eu_source, s.threshold_rule, s.regional_agreement,
  s.length_covered,
  CASE WHEN EXISTS (
    SELECT 1 FROM variables_rows v
    WHERE v.ms IS NOT DISTINCT FROM s.ms AND v.region IS NOT DISTINCT FROM s.region
      AND v.rfmo IS NOT DISTINCT FROM s.rfmo AND v.species IS NOT DISTINCT FROM s.species
      AND v.area IS NOT DISTINCT FROM s.area
  ) THEN 'Y' ELSE 'N' END AS bio_selected,
  s.comments
FROM stocks_rows s
