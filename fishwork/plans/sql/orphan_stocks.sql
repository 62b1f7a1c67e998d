-- uses: stocks_rows, variables_rows, variables_per_stock, reconcile_plan
SELECT region, species, area FROM reconcile_plan WHERE n_var >= 1 AND avg_landings_t IS NULL
