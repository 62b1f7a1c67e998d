-- uses: renamed_catches, eu_species_totals, national_share, national_average_landings, rename_notes
SELECT
  s.template_row,
  'FRA' AS ms,
  '2018-2020' AS reference_period,
  s.region,
  s.rfmo,
  s.species,
  s.area,
  coalesce(CAST(CAST(trunc(a.avg_tonnes) AS BIGINT) AS VARCHAR), 'None') AS avg_landings,
  'RFMO statistics' AS landings_source,
  '' AS eu_tac,
  coalesce(printf('%.15g', sh.share_pct), 'None') AS eu_share,
  sh.share_pct AS eu_share_pct,
  'RFMO statistics' AS eu_source,
  '' AS threshold_rule,
  'N' AS regional_agreement,
  coalesce(n.note, '') AS comments
FROM stock_template s
LEFT JOIN national_average_landings a ON a.rfmo = s.rfmo AND a.species = s.species
LEFT JOIN national_share sh ON sh.rfmo = s.rfmo AND sh.species = s.species
LEFT JOIN rename_notes n ON n.rfmo = s.rfmo AND n.species = s.species
WHERE s.rfmo IN ('ICCAT', 'IOTC')
