SELECT r.event_id, r.run_id, r.url, q.event_id AS request_event_id,
    epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
FROM http_events r
LEFT JOIN (SELECT * FROM http_events WHERE kind = 'request') q
    ON q.run_id = r.run_id AND q.url = r.url AND q.ts <= r.ts
WHERE r.kind = 'response' AND contains(r.url, '/api/')
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY q.ts DESC, q.event_id DESC) = 1
