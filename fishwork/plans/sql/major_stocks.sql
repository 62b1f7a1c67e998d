-- uses: stocks_rows
SELECT * FROM stocks_rows
WHERE CASE
  WHEN isnan(TRY_CAST(regexp_replace(avg_landings_t, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN false
  ELSE TRY_CAST(regexp_replace(avg_landings_t, '^\s+|\s+$', '', 'g') AS DOUBLE) >= 200
END
