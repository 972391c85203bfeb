WITH bought AS (
    SELECT sale_contract,
        count(*) AS purchase_lines,
        count(*) FILTER (remaining_quantity > 0) AS open_lines,
        sum(coalesce(purchase_value, 0))::DECIMAL(30, 4) AS purchase_value,
        max(expected_deliver_date) FILTER (remaining_quantity > 0) AS last_due
    FROM stock_in
    WHERE sale_contract IS NOT NULL
    GROUP BY ALL
)
SELECT bought.*, count(order_id) AS sold_lines,
    sum(coalesce(expected_revenue, 0))::DECIMAL(30, 4) AS expected_revenue
FROM bought LEFT JOIN stock_out ON order_id = sale_contract
GROUP BY ALL
