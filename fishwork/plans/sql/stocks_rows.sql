-- Stocks sheet without its guidance row.
SELECT * FROM workplan_stocks WHERE sheet_row <> 1
