-- uses: variables_rows
SELECT
  ms, region, rfmo, species, area,
  CAST(count(DISTINCT coalesce(biological_variable, chr(0) || 'blank')) AS BIGINT) AS n_var
FROM variables_rows
WHERE ms IS NOT NULL AND region IS NOT NULL AND rfmo IS NOT NULL AND species IS NOT NULL AND area IS NOT NULL
GROUP BY ms, region, rfmo, species, area
