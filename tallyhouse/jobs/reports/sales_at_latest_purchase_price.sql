WITH prices AS (
    SELECT good_code, order_date AS price_date, max(unit_price) AS unit_price
    FROM stock_in
    WHERE unit_price IS NOT NULL AND order_date IS NOT NULL AND good_code IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, s.good_code, order_date, ordered_quantity, expected_revenue, price_date,
    unit_price,
    (expected_revenue - round(ordered_quantity * unit_price, 4))::DECIMAL(38, 4) AS margin
FROM stock_out s ASOF LEFT JOIN prices p ON s.good_code = p.good_code AND order_date >= price_date
