WITH checks(table_name, order_or_storage, good_code, column_name, stated, computed) AS (
    SELECT 'stock_in', order_id, good_code, 'remaining_quantity', remaining_quantity,
        ordered_quantity - delivered_quantity
    FROM stock_in
    UNION ALL
    SELECT 'stock_in', order_id, good_code, 'purchase_value', purchase_value,
        round(ordered_quantity * unit_price, 4)
    FROM stock_in
    UNION ALL
    SELECT 'stock_out', order_id, good_code, 'remaining_quantity', remaining_quantity,
        ordered_quantity - delivered_quantity
    FROM stock_out
    UNION ALL
    SELECT 'stock_out', order_id, good_code, 'unrealized_revenue', unrealized_revenue,
        expected_revenue - realized_revenue
    FROM stock_out
    UNION ALL
    SELECT 'stock_remaining', storage_name, good_code, 'stock_remaining_quantity',
        stock_remaining_quantity, stock_in_quantity - stock_out_quantity
    FROM stock_remaining
)
SELECT * REPLACE (computed::DECIMAL(37, 4) AS computed) FROM checks WHERE stated <> computed
