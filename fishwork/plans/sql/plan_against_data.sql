-- uses: stocks_rows, stocks_table
SELECT
  p.sheet_row,
  d.template_row,
  CASE WHEN p.here THEN p.region ELSE d.region END AS region,
  CASE WHEN p.here THEN p.rfmo ELSE d.rfmo END AS rfmo,
  CASE WHEN p.here THEN p.species ELSE d.species END AS species,
  CASE WHEN p.here THEN p.area ELSE d.area END AS area,
  p.t AS declared_t,
  d.t AS computed_t,
  p.share AS declared_share_pct,
  d.eu_share_pct AS computed_share_pct,
  p.length_covered AS declared_covered,
  d.length_covered AS computed_covered,
  p.bio_selected AS declared_selected,
  d.bio_selected AS computed_selected,
  CASE WHEN p.here AND d.here THEN p.t IS DISTINCT FROM d.t END AS landings_differ,
  CASE WHEN p.here AND d.here THEN p.length_covered IS DISTINCT FROM d.length_covered END AS covered_differ,
  CASE WHEN p.here AND d.here THEN p.bio_selected IS DISTINCT FROM d.bio_selected END AS selected_differ
FROM (
  SELECT *, true AS here,
    CASE WHEN regexp_matches(avg_landings_t, '^\s*[+-]?[0-9.]+(e[+-]?[0-9]+)?\s*$', 'i') THEN TRY_CAST(trim(avg_landings_t) AS DOUBLE) END AS t,
    CASE WHEN regexp_matches(eu_share_pct, '^\s*[+-]?[0-9.]+(e[+-]?[0-9]+)?\s*$', 'i') THEN TRY_CAST(trim(eu_share_pct) AS DOUBLE) END AS share
  FROM stocks_rows
) p
FULL JOIN (
  SELECT *, true AS here, TRY_CAST(nullif(avg_landings, 'None') AS DOUBLE) AS t FROM stocks_table
) d ON coalesce(p.region, chr(1)) = coalesce(d.region, chr(1)) AND coalesce(p.rfmo, chr(1)) = coalesce(d.rfmo, chr(1))
  AND coalesce(p.species, chr(1)) = coalesce(d.species, chr(1)) AND coalesce(p.area, chr(1)) = coalesce(d.area, chr(1))
