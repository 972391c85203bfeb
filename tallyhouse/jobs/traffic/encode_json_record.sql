SELECT 'requests' AS log, to_json(r)::VARCHAR AS line FROM project_api_requests r
UNION ALL
SELECT 'responses', to_json(r)::VARCHAR FROM project_api_responses r
UNION ALL
SELECT 'tokens', to_json(r)::VARCHAR FROM filter_json_has_key r
