WITH used(table_name, column_name, dimension, value) AS (
    SELECT 'stock_in', 'supplier_code', 'dim_supplier', supplier_code FROM stock_in
    UNION ALL SELECT 'stock_in', 'good_code', 'dim_product', good_code FROM stock_in
    UNION ALL SELECT 'stock_out', 'customer_code', 'dim_customer', customer_code FROM stock_out
    UNION ALL SELECT 'stock_out', 'good_code', 'dim_product', good_code FROM stock_out
    UNION ALL SELECT 'stock_remaining', 'good_code', 'dim_product', good_code FROM stock_remaining
    UNION ALL SELECT 'stock_remaining', 'storage_name', 'dim_storage', storage_name
        FROM stock_remaining
    UNION ALL SELECT 'dim_product', 'material_code', 'dim_product', material_code FROM dim_product
    UNION ALL SELECT 'dim_product', 'measurement_unit', 'dim_measurement_unit', measurement_unit
        FROM dim_product
    UNION ALL SELECT report, 'storage_group_name', 'dim_storage_group_category', storage_group_name
        FROM dim_lookups WHERE report = 'dim_storage_group'
), listed(dimension, value) AS (
    SELECT 'dim_supplier', supplier_code FROM dim_supplier
    UNION SELECT 'dim_customer', customer_code FROM dim_customer
    UNION SELECT 'dim_product', product_code FROM dim_product
    UNION SELECT report, CASE report
        WHEN 'dim_measurement_unit' THEN measurement_unit
        WHEN 'dim_storage' THEN storage_name
        WHEN 'dim_storage_group_category' THEN storage_group_name
    END FROM dim_lookups
), orphans AS (
    SELECT *, count(*) AS orphan_rows
    FROM used ANTI JOIN listed USING (dimension, value)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, column_name, value, orphan_rows, (
    SELECT min(l.value) FROM listed l
    WHERE l.dimension = o.dimension AND lower(trim(l.value, ' ')) = lower(trim(o.value, ' '))
) AS near_match
FROM orphans o
