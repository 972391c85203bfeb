SELECT ts::DATE AS day, endpoint,
    count(DISTINCT event_id) FILTER (kind = 'request') AS requests,
    count(DISTINCT event_id) FILTER (kind = 'response') AS responses,
    count(DISTINCT event_id) FILTER (kind = 'response' AND status >= 400) AS errors,
    count(DISTINCT event_id) FILTER (kind = 'response' AND valid_body IS NULL) AS unparsed,
    count(DISTINCT run_id) AS runs
FROM described_events
WHERE is_api AND kind IN ('request', 'response')
GROUP BY ALL
