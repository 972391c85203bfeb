-- The rows of the eight keyed tables, each as a list of texts and a list of key texts.
WITH records AS (
    SELECT report, to_json(t) AS record FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_lookups) t
    UNION ALL
    SELECT 'dim_supplier', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_supplier) t
    UNION ALL
    SELECT 'dim_customer', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer) t
    UNION ALL
    SELECT 'dim_product', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product) t
    UNION ALL
    SELECT 'stock_in', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_in) t
)
SELECT report,
    list_transform(names, lambda name: json_extract_string(record, name)) AS stored,
    list_transform(keys, lambda name: json_extract_string(record, name)) AS key,
    list_count(key) = len(key) AS is_complete,
    json_extract_string(record, 'updated_at')::TIMESTAMP AS updated_at
FROM records JOIN report_layouts USING (report)
