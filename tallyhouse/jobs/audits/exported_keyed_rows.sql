-- The last row of each key in the backlog, in the same form as the stored keyed rows.
WITH typed AS (
    SELECT report, run_at, sheet_id, row_no, names, keys,
        list_transform(types, lambda type, i: CASE type
            WHEN 'bigint' THEN integers[i]::VARCHAR
            WHEN 'dec' THEN decimals[i]::VARCHAR
            WHEN 'ts' THEN times[i]::VARCHAR
            ELSE texts[i]
        END) AS exported
    FROM accepted_rows
), keyed AS (
    SELECT *, list_transform(keys, lambda name: exported[list_position(names, name)]) AS key
    FROM typed
)
SELECT report, key, exported, run_at
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY report, key ORDER BY run_at DESC, sheet_id DESC, row_no DESC
) = 1
