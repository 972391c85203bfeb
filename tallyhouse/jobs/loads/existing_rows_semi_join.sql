SELECT _run_at AS run_at, _sheet_id AS sheet_id, _row_no AS row_no, COLUMNS('^[^_]')
FROM matched_purchases
WHERE _stored_rows > 0
