SELECT DISTINCT event_id,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN valid_body IS NULL THEN 'invalid'
        WHEN json_type(valid_body) = 'VARCHAR' THEN 'string'
        WHEN json_type(valid_body) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
            THEN lower(json_type(valid_body))
        ELSE 'number'
    END AS json_type,
    CASE json_type(valid_body)
        WHEN 'OBJECT' THEN list_unique(json_keys(valid_body))
        WHEN 'ARRAY' THEN json_array_length(valid_body)
    END::BIGINT AS size,
    has_access_token
FROM described_events
WHERE kind = 'response'
