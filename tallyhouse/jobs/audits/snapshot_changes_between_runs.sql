WITH steps AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_run_at
    FROM complete_runs
    WHERE report = 'stock_remaining'
    QUALIFY previous_run_at IS NOT NULL
), balances AS (
    SELECT run_at AS taken_at, texts[1] AS storage_name, texts[2] AS good_code,
        sum(coalesce(decimals[5], 0))::DECIMAL(30, 4) AS quantity
    FROM accepted_rows
    WHERE report = 'stock_remaining'
    GROUP BY ALL
), compared AS (
    SELECT run_at, previous_run_at, storage_name, good_code,
        max(quantity) FILTER (taken_at = previous_run_at) AS old_quantity,
        max(quantity) FILTER (taken_at = run_at) AS new_quantity
    FROM steps JOIN balances ON taken_at IN (run_at, previous_run_at)
    GROUP BY ALL
)
SELECT run_at, previous_run_at, storage_name, good_code,
    if(old_quantity IS NULL, 'added', if(new_quantity IS NULL, 'removed', 'changed')) AS change,
    old_quantity, new_quantity
FROM compared
WHERE old_quantity IS DISTINCT FROM new_quantity
