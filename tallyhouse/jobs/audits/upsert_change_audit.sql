WITH pairs AS (
    SELECT report, stored, exported
    FROM stored_keyed_rows JOIN exported_keyed_rows USING (report, key)
    WHERE is_complete
), cells AS (
    SELECT report, keys, stored IS NOT NULL AS is_pair,
        unnest(names) AS column_name, unnest(stored) AS old, unnest(exported) AS new
    FROM report_layouts LEFT JOIN pairs USING (report)
    WHERE mode = 'upsert'
)
SELECT report, column_name,
    count(*) FILTER (is_pair) AS matched,
    count(*) FILTER (old <> new) AS changed,
    count(old) FILTER (new IS NULL) AS blanked,
    count(new) FILTER (old IS NULL) AS filled
FROM cells
WHERE NOT list_contains(keys, column_name)
GROUP BY ALL
