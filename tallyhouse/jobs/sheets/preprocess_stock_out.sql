SELECT sheet_id, run_at, row_no,
    times[1] AS order_date, texts[2] AS order_id, texts[3] AS order_status,
    texts[4] AS sale_staff_name, texts[5] AS customer_code, texts[6] AS customer_name,
    texts[7] AS good_code, decimals[8] AS ordered_quantity, decimals[9] AS delivered_quantity,
    decimals[10] AS remaining_quantity, decimals[11] AS expected_revenue,
    texts[12] AS other_conditions, decimals[13] AS deposit_amount, decimals[14] AS realized_revenue,
    decimals[15] AS unrealized_revenue, texts[16] AS note, texts[17] AS profitability,
    texts[18] AS payment
FROM accepted_rows
WHERE report = 'stock_out'
