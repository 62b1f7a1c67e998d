-- Variables sheet without its guidance row.
SELECT * FROM workplan_variables WHERE sheet_row <> 1
