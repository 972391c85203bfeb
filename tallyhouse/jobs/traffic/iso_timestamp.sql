SELECT event_id, ts, "timestamp" FROM described_events
