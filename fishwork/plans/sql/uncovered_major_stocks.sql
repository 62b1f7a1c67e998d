-- uses: stocks_rows, major_stocks
SELECT * FROM major_stocks WHERE threshold_rule = 'None' AND length_covered = 'N'
