SELECT event_id, "timestamp", method, url, payload
FROM described_events
WHERE is_api AND kind = 'request'
