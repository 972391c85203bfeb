-- DuckDB's JSON reader also allows trailing commas, NaN and Infinity, so those are ruled out here.
SELECT *,
    contains(url, '/api/') AS is_api,
    split_part(url, '?', 1) AS endpoint,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp",
    md5(url) || '.json' AS file,
    CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN body END AS valid_body,
    coalesce(list_contains(json_keys(valid_body), 'access_token'), false) AS has_access_token
FROM http_events
