SELECT url, file, event_id, ts, status, body
FROM described_events
WHERE is_api AND kind = 'response' AND valid_body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ts DESC, event_id DESC) = 1
