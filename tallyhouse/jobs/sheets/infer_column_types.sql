WITH columns AS (
    SELECT sheet_id, run_at, report, unnest(names) AS column_name
    FROM sheet_extents
    WHERE width >= len(names)
)
SELECT sheet_id, run_at, report, column_name,
    CASE count(value)
        WHEN 0 THEN 'void'
        WHEN count(as_integer) FILTER (kind = 'n') THEN 'bigint'
        WHEN count(*) FILTER (kind = 'n') THEN 'double'
        WHEN count(*) FILTER (kind = 'd') THEN 'timestamp'
        WHEN count(*) FILTER (kind = 'b') THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS non_null
FROM columns LEFT JOIN data_cells USING (sheet_id, run_at, report, column_name)
GROUP BY ALL
