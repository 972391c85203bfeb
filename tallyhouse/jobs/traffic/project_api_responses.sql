SELECT event_id, "timestamp", url, status, file
FROM described_events
WHERE is_api AND kind = 'response' AND valid_body IS NOT NULL
