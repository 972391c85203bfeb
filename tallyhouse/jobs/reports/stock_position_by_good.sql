WITH flows(good_code, held, bought, sold) AS (
    SELECT good_code, stock_remaining_quantity, 0, 0 FROM stock_remaining
    UNION ALL SELECT good_code, 0, remaining_quantity, 0 FROM stock_in
    UNION ALL SELECT good_code, 0, 0, remaining_quantity FROM stock_out
), goods AS (
    SELECT good_code,
        coalesce(sum(held), 0)::DECIMAL(30, 4) AS on_hand,
        coalesce(sum(bought), 0)::DECIMAL(30, 4) AS incoming,
        coalesce(sum(sold), 0)::DECIMAL(30, 4) AS outgoing,
        (on_hand + incoming - outgoing)::DECIMAL(30, 4) AS projected
    FROM flows
    WHERE good_code IS NOT NULL
    GROUP BY good_code
), minimums AS (
    SELECT product_code AS good_code, max(inventory_quantity_threshold) AS threshold
    FROM dim_product
    GROUP BY ALL
)
SELECT *, projected < coalesce(threshold, 0) AS below_threshold
FROM goods LEFT JOIN minimums USING (good_code)
