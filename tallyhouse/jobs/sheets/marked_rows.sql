-- Every row of those sheets, with what each cleaning step would make of it.
SELECT *,
    list_transform(cells[1:len(names)], lambda c: CASE WHEN c NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN c END) AS texts,
    width >= len(names) AND row_no > header_rows AND row_no <= last_row - footer_rows AS in_body,
    report IN ('stock_in', 'stock_out') AND coalesce(cells[1] = 'Tổng cộng', false) AS is_total,
    in_body AND NOT is_total AND len(list_filter(texts, lambda t: t IS NOT NULL)) > 0 AS is_data,
    list_transform(texts, lambda t: CASE
        WHEN regexp_full_match(t, '-?[0-9]{1,18}') THEN try_cast(t AS BIGINT)
    END) AS integers,
    list_transform(texts, lambda t: CASE
        WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(t AS DECIMAL(20, 4))
    END) AS decimals,
    list_transform(texts, lambda t: CASE
        WHEN regexp_matches(t, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(replace(t, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END) AS times
FROM sheet_rows JOIN sheet_extents USING (sheet_id, run_at, report)
