WITH target AS (
    SELECT * FROM stock_in
    QUALIFY order_id || supplier_code || good_code IS NULL
        OR count(*) OVER (PARTITION BY order_id, supplier_code, good_code) = 1
)
SELECT * FROM target ANTI JOIN matched_purchases USING (order_id, supplier_code, good_code)
UNION ALL
SELECT COLUMNS('^[^_]'),
    CASE WHEN _is_complete AND (_stored_rows = 1 OR _versions > 1) THEN TIMESTAMP '2024-02-01' END
FROM matched_purchases
WHERE _is_last OR NOT _is_complete
