SELECT sheet_id, run_at, row_no,
    texts[1] AS bank_code, texts[2] AS order_id, texts[3] AS supplier_code, texts[4] AS good_code,
    decimals[5] AS ordered_quantity, decimals[6] AS delivered_quantity,
    decimals[7] AS remaining_quantity, decimals[8] AS unit_price, decimals[9] AS purchase_value,
    times[10] AS order_date, texts[11] AS order_status, times[12] AS expected_deliver_date,
    texts[13] AS note, texts[14] AS registered_storage, times[15] AS payment_due_date,
    texts[16] AS payment_check, texts[17] AS sale_contract, times[18] AS storage_due_date
FROM accepted_rows
WHERE report = 'stock_in'
