-- uses: stocks_rows, variables_rows, variables_per_stock, reconcile_plan
SELECT region, count(*) FILTER (WHERE bio_selected = 'Y') AS n
FROM reconcile_plan
WHERE length_covered = 'Y' AND n_var IS NULL AND region IS NOT NULL AND bio_selected IS NOT NULL
GROUP BY region
