WITH amounts AS (
    SELECT sheet_id, run_at, report, row_no, is_total,
        decimals[if(report = 'stock_in', 9, 11)] AS amount,
        count(*) FILTER (is_total) OVER (
            PARTITION BY sheet_id, run_at, report ORDER BY row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS totals_above
    FROM marked_rows JOIN accepted_sheets USING (sheet_id, run_at, report)
    WHERE is_data OR (is_total AND row_no > header_rows)
)
SELECT sheet_id, run_at, report, max(row_no) AS row_no,
    count(*) - 1 AS lines,
    max(amount) FILTER (is_total) AS stated,
    coalesce(sum(amount) FILTER (NOT is_total), 0)::DECIMAL(30, 4) AS computed,
    coalesce(stated = computed, false) AS agrees
FROM amounts
GROUP BY sheet_id, run_at, report, totals_above
HAVING bool_or(is_total)
