SELECT _sheet_id AS sheet_id, _row_no AS row_no, order_id, supplier_code, good_code,
    _stored_rows AS stored_rows,
    CASE
        WHEN _stored_rows = 0 THEN 'insert'
        WHEN NOT _is_complete THEN 'lost'
        WHEN _is_last THEN 'update'
        ELSE 'superseded'
    END AS action
FROM matched_purchases
