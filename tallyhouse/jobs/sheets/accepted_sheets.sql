SELECT sheet_id, run_at, report FROM sheet_extents WHERE width >= len(names)
EXCEPT
SELECT sheet_id, run_at, report FROM data_cells WHERE misfits AND NOT is_lenient
