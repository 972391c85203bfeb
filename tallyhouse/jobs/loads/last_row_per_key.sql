SELECT COLUMNS('^[^_]'),
    _sheet_id AS sheet_id, _run_at AS run_at, _row_no AS row_no, _versions AS versions
FROM matched_purchases
WHERE _is_last
