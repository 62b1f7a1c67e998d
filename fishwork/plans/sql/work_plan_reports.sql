-- uses: stocks_table
SELECT * FROM stocks_table
