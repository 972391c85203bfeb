SELECT event_id, run_id, kind, ts, method, url, status FROM described_events WHERE is_api
