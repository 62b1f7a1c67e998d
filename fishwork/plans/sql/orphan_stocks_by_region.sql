-- uses: stocks_rows, variables_rows, variables_per_stock, reconcile_plan, orphan_stocks
SELECT region, count(*) AS n FROM orphan_stocks WHERE region IS NOT NULL GROUP BY region
