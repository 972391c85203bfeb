WITH newest AS (SELECT max(run_at) AS run_at FROM complete_runs WHERE report = 'stock_remaining')
SELECT texts[1] AS storage_name, texts[2] AS good_code, decimals[3] AS stock_in_quantity,
    decimals[4] AS stock_out_quantity, decimals[5] AS stock_remaining_quantity, run_at
FROM accepted_rows JOIN newest USING (run_at)
WHERE report = 'stock_remaining'
UNION ALL
SELECT *, NULL FROM stock_remaining WHERE (SELECT run_at FROM newest) IS NULL
