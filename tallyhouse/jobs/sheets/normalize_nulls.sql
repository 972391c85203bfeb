SELECT sheet_id, run_at, report, row_no, to_json(texts)::VARCHAR AS cells
FROM marked_rows
WHERE is_data
