-- Each exported purchase line with how its key stands in the table and in the batch.
WITH counted AS (
    SELECT *, (
        SELECT count(*) FROM stock_in s
        WHERE s.order_id IS NOT DISTINCT FROM b.order_id
            AND s.supplier_code IS NOT DISTINCT FROM b.supplier_code
            AND s.good_code IS NOT DISTINCT FROM b.good_code
    ) AS _stored_rows
    FROM preprocess_stock_in b
)
SELECT * EXCLUDE (sheet_id, run_at, row_no),
    sheet_id AS _sheet_id, run_at AS _run_at, row_no AS _row_no,
    order_id || supplier_code || good_code IS NOT NULL AS _is_complete,
    count(*) OVER same_key AS _versions,
    min(run_at) OVER same_key AS _first_run,
    row_number() OVER (same_key ORDER BY run_at DESC, sheet_id DESC, row_no DESC) = 1 AS _is_last
FROM counted
WINDOW same_key AS (PARTITION BY order_id, supplier_code, good_code)
