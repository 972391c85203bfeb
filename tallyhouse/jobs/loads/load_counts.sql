SELECT _run_at AS run_at, _sheet_id AS sheet_id,
    count(*) AS rows_read,
    count(*) FILTER (_stored_rows = 0) AS inserted,
    count(*) FILTER (_stored_rows > 0) AS updated,
    count(*) FILTER (_stored_rows > 0 AND NOT _is_complete) AS lost
FROM matched_purchases
GROUP BY ALL
