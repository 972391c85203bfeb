WITH newest AS (SELECT report, max(run_at) AS newest_run FROM accepted_sheets GROUP BY ALL)
SELECT report, key[1] AS key_value, count(*) AS stored_rows,
    max(updated_at) AS last_updated_at, run_at AS last_exported_at
FROM stored_keyed_rows JOIN newest USING (report) LEFT JOIN exported_keyed_rows USING (report, key)
WHERE report IN ('dim_supplier', 'dim_customer', 'dim_product')
    AND is_complete AND run_at IS DISTINCT FROM newest_run
GROUP BY ALL
