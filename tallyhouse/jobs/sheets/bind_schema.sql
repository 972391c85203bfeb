SELECT run_at, sheet_id, row_no,
    texts[1] AS bank_code, texts[2] AS order_id, texts[3] AS supplier_code, texts[4] AS good_code,
    texts[5] AS ordered_quantity, texts[6] AS delivered_quantity, texts[7] AS remaining_quantity,
    texts[8] AS unit_price, texts[9] AS purchase_value, texts[10] AS order_date,
    texts[11] AS order_status, texts[12] AS expected_deliver_date, texts[13] AS note,
    texts[14] AS registered_storage, texts[15] AS payment_due_date, texts[16] AS payment_check,
    texts[17] AS sale_contract, texts[18] AS storage_due_date
FROM marked_rows
WHERE is_data AND report = 'stock_in'
