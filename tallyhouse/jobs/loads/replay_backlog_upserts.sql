WITH grown AS (
    SELECT * FROM stock_in
    UNION ALL
    SELECT COLUMNS('^[^_]'), NULL
    FROM matched_purchases
    WHERE _stored_rows = 0 AND _run_at = _first_run
), updates AS (
    SELECT COLUMNS('^[^_]'), _run_at AS updated_at
    FROM matched_purchases
    WHERE _is_last AND (_stored_rows > 0 OR _run_at > _first_run)
)
SELECT * FROM grown ANTI JOIN updates USING (order_id, supplier_code, good_code)
UNION ALL
SELECT updates.* FROM grown JOIN updates USING (order_id, supplier_code, good_code)
