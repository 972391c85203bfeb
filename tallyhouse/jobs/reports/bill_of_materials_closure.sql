WITH RECURSIVE links AS (
    SELECT DISTINCT product_code, material_code
    FROM dim_product
    WHERE product_code IS NOT NULL AND material_code IS NOT NULL
), walks AS (
    SELECT product_code, material_code, [material_code] AS visited FROM links
    UNION ALL
    SELECT w.product_code, l.material_code, list_append(visited, l.material_code)
    FROM walks w JOIN links l ON l.product_code = w.material_code
    WHERE NOT list_contains(visited, l.material_code)
)
SELECT product_code, material_code, min(len(visited))::INT AS depth,
    material_code NOT IN (SELECT product_code FROM links) AS is_base
FROM walks
GROUP BY product_code, material_code
