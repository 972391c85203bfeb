SELECT * FROM dim_customer ANTI JOIN exported_customers USING (customer_code)
UNION ALL
SELECT b.* EXCLUDE (_versions, _is_last), TIMESTAMP '2024-02-01'
FROM dim_customer JOIN exported_customers b USING (customer_code)
WHERE _is_last
