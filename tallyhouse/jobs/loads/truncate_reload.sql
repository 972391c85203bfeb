SELECT * EXCLUDE (run_at) FROM stream_snapshot_reload
