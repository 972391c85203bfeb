SELECT *, to_json(r)::VARCHAR AS line
FROM (SELECT "timestamp", method, url, payload FROM project_api_requests) r
