SELECT DISTINCT report, key[1]::BIGINT AS "index", stored[2] AS stored_code,
    exported[2] AS new_code, (
        SELECT min(other.key[1]::BIGINT) FROM stored_keyed_rows other
        WHERE other.report = b.report AND other.stored[2] = b.exported[2]
    ) AS moved_from
FROM stored_keyed_rows JOIN exported_keyed_rows b USING (report, key)
WHERE report IN ('dim_storage', 'dim_supplier', 'dim_product')
    AND is_complete AND stored[2] IS DISTINCT FROM exported[2]
