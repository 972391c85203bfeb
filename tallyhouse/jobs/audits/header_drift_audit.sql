WITH titles AS (
    SELECT e.sheet_id, e.run_at, e.report,
        generate_subscripts(names, 1)::INT AS col_no, unnest(names) AS column_name,
        coalesce(unnest(cells[1:len(names)]), '') AS found_title
    FROM sheet_extents e LEFT JOIN sheet_rows r
        ON (r.sheet_id, r.run_at, r.report) = (e.sheet_id, e.run_at, e.report)
        AND r.row_no = e.header_rows
    WHERE width > 0
), usual AS (
    SELECT report, col_no, column_name, found_title AS usual_title
    FROM titles
    GROUP BY report, col_no, column_name, found_title
    QUALIFY row_number() OVER (PARTITION BY report, col_no ORDER BY count(*) DESC, found_title) = 1
)
SELECT sheet_id, run_at, report, col_no, column_name, usual_title, found_title, (
    SELECT arg_min(u.column_name, u.col_no) FROM usual u
    WHERE u.report = titles.report AND u.usual_title = titles.found_title
) AS belongs_to
FROM titles JOIN usual USING (report, col_no, column_name)
WHERE found_title <> usual_title
