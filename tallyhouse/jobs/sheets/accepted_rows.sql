SELECT * FROM marked_rows JOIN accepted_sheets USING (sheet_id, run_at, report) WHERE is_data
