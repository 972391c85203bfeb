-- Each backlog sheet of a known report, with its layout, last row and width.
WITH measured AS (
    SELECT *, list_max(list_transform(cells, lambda c, i: CASE WHEN c <> '' THEN i END)) AS width
    FROM sheet_rows
), extents AS (
    SELECT sheet_id, run_at, report,
        coalesce(max(row_no) FILTER (width > 0), 0) AS last_row, coalesce(max(width), 0) AS width
    FROM measured
    GROUP BY ALL
)
SELECT * FROM extents JOIN report_layouts USING (report)
