SELECT sheet_id, run_at, report, row_no, column_name, value FROM data_cells
