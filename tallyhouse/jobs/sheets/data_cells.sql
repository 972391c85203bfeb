-- The non-null cells of all data rows, with whether they fit their column.
WITH cells AS (
    SELECT sheet_id, run_at, report, row_no,
        unnest(names) AS column_name, unnest(types) AS type, unnest(texts) AS value,
        unnest(kinds) AS kind, unnest(integers) AS as_integer, unnest(decimals) AS as_decimal,
        unnest(times) AS as_time
    FROM marked_rows
    WHERE is_data
)
SELECT *,
    CASE type
        WHEN 'bigint' THEN as_integer::VARCHAR
        WHEN 'dec' THEN as_decimal::VARCHAR
        WHEN 'ts' THEN as_time::VARCHAR
        ELSE value
    END AS typed_text,
    typed_text IS NULL AS misfits,
    report = 'stock_in' AND type = 'ts' AS is_lenient
FROM cells
WHERE value IS NOT NULL
