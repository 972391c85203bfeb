WITH RECURSIVE parties AS (
    SELECT 'supplier' AS role, supplier_code AS code, role || ':' || code AS id,
        [tax_identification_number, phone_number] AS numbers
    FROM dim_supplier
    UNION ALL
    SELECT 'customer', customer_code, 'customer:' || customer_code,
        [tax_identification_number, phone_number, cellphone_number]
    FROM dim_customer
), holders AS (
    SELECT DISTINCT id, generate_subscripts(numbers, 1) = 1 AS is_tax,
        regexp_replace(unnest(numbers), '[^0-9]', '', 'g') AS digits
    FROM parties
    WHERE id IS NOT NULL
), reached AS (
    SELECT role, code, id FROM parties WHERE id IS NOT NULL
    UNION
    SELECT role, code, other.id
    FROM reached JOIN holders own USING (id) JOIN holders other USING (is_tax, digits)
    WHERE ltrim(digits, '0') <> ''
)
SELECT role, code, min(id) AS cluster_id, count(DISTINCT id) AS cluster_size
FROM reached
GROUP BY ALL
