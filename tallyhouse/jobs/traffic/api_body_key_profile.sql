WITH members AS (
    SELECT event_id, ts, endpoint,
        unnest(json_keys(valid_body)) AS field,
        unnest(json_type(valid_body, '$.*')) AS type,
        generate_subscripts(json_keys(valid_body), 1) AS position
    FROM described_events
    WHERE is_api AND kind = 'response' AND json_type(valid_body) = 'OBJECT'
), last_members AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (PARTITION BY event_id, field ORDER BY position DESC) = 1
)
SELECT endpoint, field,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS bodies, min(ts) AS first_ts, max(ts) AS last_ts
FROM last_members
GROUP BY ALL
