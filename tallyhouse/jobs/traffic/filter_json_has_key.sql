SELECT event_id, "timestamp", url
FROM described_events
WHERE is_api AND kind = 'response' AND has_access_token
