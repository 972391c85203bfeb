WITH months AS (
    SELECT customer_code, date_trunc('month', order_date)::DATE AS month,
        count(DISTINCT order_id) AS orders,
        sum(coalesce(expected_revenue, 0))::DECIMAL(30, 4) AS expected_revenue,
        sum(coalesce(realized_revenue, 0))::DECIMAL(30, 4) AS realized_revenue
    FROM stock_out
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_code, month,
    (SELECT min(customer_name) FROM dim_customer c WHERE c.customer_code = m.customer_code)
        AS customer_name,
    orders, expected_revenue, realized_revenue,
    (sum(realized_revenue) OVER (PARTITION BY customer_code ORDER BY month))::DECIMAL(30, 4)
        AS realized_to_date,
    rank() OVER (PARTITION BY month ORDER BY realized_revenue DESC) AS month_rank
FROM months m
