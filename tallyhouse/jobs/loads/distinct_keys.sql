SELECT order_id, supplier_code, good_code, count(*) AS stored_rows FROM stock_in GROUP BY ALL
