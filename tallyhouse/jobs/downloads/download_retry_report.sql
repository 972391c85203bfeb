WITH visits AS (
    SELECT run_id, url,
        count(*) FILTER (src_path <> '') AS working,
        count(*) FILTER (src_path <> '' AND attempt = 1) AS at_once,
        count(path) FILTER (src_path <> '') AS existing
    FROM downloads LEFT JOIN workbooks ON path = src_path
    GROUP BY ALL
)
SELECT split_part(url, '?', 1) AS page,
    count(*) AS visits,
    count(*) FILTER (at_once > 0) AS first_try,
    count(*) FILTER (at_once = 0 AND working > 0) AS after_retry,
    count(*) FILTER (working = 0) AS failed,
    count(*) FILTER (working > 0 AND existing = 0) AS vanished
FROM visits
GROUP BY ALL
