SELECT report, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
    count(*) AS copies, count(DISTINCT stored) AS variants, is_complete AS blocks_unique_index
FROM stored_keyed_rows
GROUP BY ALL
HAVING count(*) > 1
