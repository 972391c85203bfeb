SELECT date_trunc('hour', ts) AS window_start, endpoint,
    count(DISTINCT event_id) AS responses,
    count(DISTINCT event_id) FILTER (status >= 400 AND status < 500) AS client_errors,
    count(DISTINCT event_id) FILTER (status >= 500) AS server_errors
FROM described_events
WHERE is_api AND kind = 'response'
GROUP BY ALL
