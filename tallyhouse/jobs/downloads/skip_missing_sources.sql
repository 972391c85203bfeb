WITH books AS (
    SELECT book_id FROM workbooks UNION SELECT book_id FROM downloads
), slots AS (
    SELECT book_id, unnest((SELECT list(report) FROM report_layouts)) AS report FROM books
), found AS (
    SELECT book_id, report, file_name, min(path) FILTER (area = 'raw') AS path
    FROM slots JOIN report_layouts USING (report) LEFT JOIN workbooks USING (book_id, file_name)
    GROUP BY ALL
)
SELECT book_id, report, if(path IS NULL, 'skipped', 'found') AS status, path,
    EXISTS (
        SELECT * FROM route_landed_files e
        WHERE e.book_id = found.book_id AND e.staged_name = found.file_name
    ) AS has_download
FROM found
