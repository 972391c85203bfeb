SELECT * FROM stock_in
UNION ALL
SELECT COLUMNS('^[^_]'), NULL FROM matched_purchases WHERE _stored_rows = 0
