SELECT sheet_id, run_at, report, row_no, column_name, value, type AS expected_type,
    if(is_lenient, 'nulled', 'rejects') AS effect
FROM data_cells
WHERE misfits
