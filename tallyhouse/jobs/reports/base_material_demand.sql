WITH RECURSIVE links AS (
    SELECT product_code, material_code, max(material_quantity)::DOUBLE AS factor
    FROM dim_product
    WHERE product_code IS NOT NULL AND material_code IS NOT NULL AND material_quantity > 0
    GROUP BY ALL
), demand AS (
    SELECT good_code, sum(remaining_quantity)::DOUBLE AS quantity
    FROM stock_out
    WHERE good_code IS NOT NULL AND remaining_quantity > 0
    GROUP BY ALL
), walks AS (
    SELECT good_code, quantity, [good_code] AS visited, false AS loops FROM demand
    UNION ALL
    SELECT material_code, quantity * factor, list_append(visited, material_code),
        list_contains(visited, material_code)
    FROM walks JOIN links ON product_code = good_code
    WHERE NOT loops
), looping AS (
    SELECT DISTINCT visited[1] AS good_code FROM walks WHERE loops
)
SELECT good_code, 'loop' AS state, quantity FROM demand JOIN looping USING (good_code)
UNION ALL
SELECT good_code, 'base', sum(quantity)
FROM walks
WHERE visited[1] NOT IN (SELECT good_code FROM looping)
    AND good_code NOT IN (SELECT product_code FROM links)
GROUP BY good_code
