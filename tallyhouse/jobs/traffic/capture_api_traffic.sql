SELECT log, event_id, "timestamp", url, method, payload, status, file FROM (
    SELECT 'requests' AS log, * FROM project_api_requests
    UNION ALL BY NAME
    SELECT 'responses' AS log, * FROM project_api_responses
    UNION ALL BY NAME
    SELECT 'tokens' AS log, * FROM filter_json_has_key
)
