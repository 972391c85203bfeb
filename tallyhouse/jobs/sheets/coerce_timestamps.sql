SELECT sheet_id, row_no, column_name, value,
    as_time AS month_first,
    CASE
        WHEN NOT regexp_full_match(value, '\d\d?/\d\d?/\d{4}') THEN as_time
        WHEN value NOT LIKE '%/0000' THEN try_strptime(value, '%d/%m/%Y')
    END AS day_first,
    CASE
        WHEN month_first IS NULL AND day_first IS NULL THEN 'invalid'
        WHEN day_first IS NULL THEN 'month_first_only'
        WHEN month_first IS NULL THEN 'day_first_only'
        WHEN month_first = day_first THEN 'same'
        ELSE 'ambiguous'
    END AS verdict
FROM data_cells JOIN accepted_sheets USING (sheet_id, run_at, report)
WHERE is_lenient
