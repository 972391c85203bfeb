WITH updates AS (
    SELECT COLUMNS('^[^_]'), TIMESTAMP '2024-02-01' AS updated_at
    FROM matched_purchases
    WHERE _is_last AND _stored_rows > 0
)
SELECT * FROM append_rows ANTI JOIN updates USING (order_id, supplier_code, good_code)
UNION ALL
SELECT updates.* FROM stock_in JOIN updates USING (order_id, supplier_code, good_code)
