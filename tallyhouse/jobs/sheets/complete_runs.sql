-- The runs in which no sheet of a report was rejected.
SELECT run_at, report
FROM sheet_extents LEFT JOIN accepted_sheets a USING (sheet_id, run_at, report)
GROUP BY ALL
HAVING count(a.sheet_id) = count(*)
