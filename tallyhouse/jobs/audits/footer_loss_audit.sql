SELECT sheet_id, run_at, report, row_no,
    nullif(cells[1], '') AS first_cell, cells[2] AS second_cell,
    len(list_filter(cells[1:len(names)], lambda c: c <> ''))::INT AS filled_cells
FROM marked_rows JOIN accepted_sheets USING (sheet_id, run_at, report)
WHERE footer_rows = 1 AND row_no = last_row AND row_no > header_rows AND texts[2] IS NOT NULL
