SELECT *, count(*) OVER (PARTITION BY book_id, staged_name) AS deliveries
FROM route_landed_files
QUALIFY seq = max(seq) OVER (PARTITION BY book_id, staged_name)
