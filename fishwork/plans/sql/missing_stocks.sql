-- uses: stocks_rows, variables_rows, variables_per_stock, reconcile_plan
SELECT region, species, area FROM reconcile_plan
WHERE length_covered = 'Y' AND bio_selected = 'Y' AND n_var IS NULL
