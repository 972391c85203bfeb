WITH grouped AS (
    SELECT *, (
        SELECT min(storage_group_name) FROM dim_lookups l
        WHERE report = 'dim_storage_group' AND l.storage_name = b.storage_name
    ) AS storage_group_name
    FROM stock_remaining b
), placed AS (
    SELECT *, (
        SELECT min(storage_group_category) FROM dim_lookups l
        WHERE report = 'dim_storage_group_category' AND l.storage_group_name = g.storage_group_name
    ) AS storage_group_category
    FROM grouped g
)
SELECT
    CASE grouping(storage_group_category, storage_group_name, storage_name)
        WHEN 0 THEN 'storage' WHEN 1 THEN 'group' WHEN 3 THEN 'category' ELSE 'total'
    END AS level,
    storage_group_category, storage_group_name, storage_name,
    count(*) AS balance_rows,
    coalesce(sum(stock_in_quantity), 0)::DECIMAL(30, 4) AS stock_in_quantity,
    coalesce(sum(stock_out_quantity), 0)::DECIMAL(30, 4) AS stock_out_quantity,
    coalesce(sum(stock_remaining_quantity), 0)::DECIMAL(30, 4) AS stock_remaining_quantity
FROM placed
GROUP BY ROLLUP (storage_group_category, storage_group_name, storage_name)
