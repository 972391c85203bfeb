WITH columns AS (
    SELECT report, unnest(names) AS column_name, unnest(types) AS declared FROM report_layouts
), cells AS (
    SELECT * FROM data_cells JOIN accepted_sheets USING (sheet_id, run_at, report)
)
SELECT report, column_name, count(value) AS non_null, max(length(value))::INT AS max_len
FROM columns LEFT JOIN cells USING (report, column_name)
WHERE declared = 'string'
GROUP BY ALL
