WITH aged AS (
    SELECT *, DATE '2024-01-01' - expected_deliver_date::DATE AS age
    FROM stock_in
    WHERE remaining_quantity > 0
)
SELECT supplier_code,
    CASE
        WHEN age > 90 THEN 'over_90'
        WHEN age > 30 THEN '31_90'
        WHEN age > 0 THEN '1_30'
        WHEN age <= 0 THEN 'not_due'
        ELSE 'undated'
    END AS bucket,
    count(*) AS lines,
    sum(remaining_quantity)::DECIMAL(30, 4) AS open_quantity,
    sum(round(remaining_quantity * coalesce(unit_price, 0), 4))::DECIMAL(38, 4) AS open_value,
    min(expected_deliver_date) AS oldest_due
FROM aged
GROUP BY ALL
