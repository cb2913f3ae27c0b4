"""What the serving queries return, stated in DuckDB SQL. The tests compare the two."""

RECENT_PAGE = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, link_id)::INT AS position, *
FROM traffic_data
WHERE "timestamp" >= (SELECT max("timestamp") FROM traffic_data) - 600
QUALIFY position <= 100"""

RECENT_LATEST_PER_LINK = """
WITH page AS (
    SELECT *, (row_number() OVER (ORDER BY "timestamp" DESC, link_id) - 3)::INT AS position
    FROM traffic_data
    WHERE "timestamp" >= (SELECT max("timestamp") FROM traffic_data) - 3600
    QUALIFY position BETWEEN 1 AND 500)
SELECT * FROM page QUALIFY position = min(position) OVER (PARTITION BY link_id)"""

LINK_HISTORY = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC)::INT AS position, *
FROM traffic_data WHERE link_id = '9000000100'
QUALIFY position <= 50"""

LINK_HISTORY_LATEST = """
SELECT *, 1 AS position FROM traffic_data WHERE link_id = '9000000100' ORDER BY "timestamp" DESC LIMIT 1"""

LINK_LATEST = """
SELECT * FROM traffic_data QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY "timestamp" DESC) = 1"""

LINK_STATS = """
SELECT link_id, avg(avg_speed) AS avg_speed_mean, count(*) AS count FROM traffic_data GROUP BY link_id"""

# printf rounds exact ties, the odd eighths, to even, so those are first nudged away from zero.
STATS_REPORT = """
SELECT link_id,
       CASE WHEN isnan(mean) THEN 'NaN'
            WHEN isinf(mean) THEN CASE WHEN mean > 0 THEN 'Infinity' ELSE '-Infinity' END
            WHEN abs(mean * 8) % 2 = 1 THEN printf('%.2f', mean + sign(mean) * 0.001)
            ELSE printf('%.2f', mean) END || ' km/h' AS mean_label,
       count
FROM (SELECT link_id, avg(avg_speed) AS mean, count(*) AS count FROM traffic_data GROUP BY link_id)"""

DASHBOARD_COUNTS = """
SELECT count(*) FILTER ("timestamp" >= (SELECT max("timestamp") FROM traffic_data) - 600) AS n_in_window,
       least(count(*) FILTER ("timestamp" >= (SELECT max("timestamp") FROM traffic_data) - 600), 100) AS n_recent,
       count(DISTINCT link_id) AS n_links, count(*) AS n_readings
FROM traffic_data"""

RESPONSE_VIOLATIONS = """
SELECT link_id, "timestamp", 'avg_speed' AS field,
       CASE WHEN avg_speed IS NULL THEN 'missing' ELSE 'not_finite' END AS problem
FROM traffic_data WHERE avg_speed IS NULL OR NOT isfinite(avg_speed)
UNION ALL
SELECT link_id, "timestamp", 'travel_time', 'missing' FROM traffic_data WHERE travel_time IS NULL"""

LINK_HISTORY_EXPORT = """
SELECT link_id,
       list({'avg_speed': avg_speed, 'travel_time': travel_time, 'timestamp': "timestamp"}
            ORDER BY "timestamp" DESC)[1:50] AS readings,
       least(count(*), 50)::INT AS n_returned, count(*) AS n_stored
FROM traffic_data GROUP BY link_id"""

CAMERA_LIST_RESPONSE = """
SELECT 'CCTV 스트림 목록 조회 성공' AS message,
       list({'id': id, 'name': name, 'stream_url': stream_url} ORDER BY id) AS data, count(*) AS n_cameras
FROM cctv_streams HAVING count(*) > 0"""

CAMERA_SLOTS = """
SELECT 'cctv' || row_number() OVER (ORDER BY id) AS slot, id, name, stream_url FROM cctv_streams ORDER BY id LIMIT 4"""

CAMERA_LOOKUP = """
SELECT request_id, CASE WHEN id IS NULL THEN 404 ELSE 200 END AS status, id, name, stream_url
FROM api_requests LEFT JOIN cctv_streams ON id = target_id
WHERE endpoint = 'cctv_by_id'"""

REQUEST_VALIDATION = """
WITH filled AS (
    SELECT request_id, endpoint, target_id,
           CASE endpoint WHEN 'recent' THEN coalesce(window_minutes, 10) END AS window_minutes,
           CASE endpoint WHEN 'recent' THEN coalesce(skip_rows, 0) END AS skip_rows,
           CASE endpoint WHEN 'recent' THEN coalesce(limit_rows, 100)
                         WHEN 'link' THEN coalesce(limit_rows, 50) END AS limit_rows
    FROM api_requests)
SELECT request_id,
       CASE WHEN coalesce(endpoint, '') NOT IN ('recent', 'link', 'stats', 'cctv_list', 'cctv_by_id', 'health')
                THEN 'unknown_endpoint'
            WHEN endpoint IN ('link', 'cctv_by_id') AND coalesce(target_id, '') = '' THEN 'missing_id'
            WHEN window_minutes NOT BETWEEN 1 AND 60 OR limit_rows > 500 OR (endpoint = 'link' AND limit_rows > 200)
                THEN 'out_of_range'
            WHEN skip_rows < 0 OR limit_rows < 0 THEN 'negative_paging'
            ELSE 'ok' END AS verdict,
       window_minutes, skip_rows, limit_rows
FROM filled"""

RECENT_REQUESTS_REPLAY = """
WITH asked AS (
    SELECT request_id, requested_at, coalesce(window_minutes, 10)::BIGINT AS span, coalesce(skip_rows, 0) AS skipped,
           coalesce(limit_rows, 100) AS size
    FROM api_requests WHERE endpoint = 'recent' AND span BETWEEN 1 AND 60 AND size BETWEEN 0 AND 500 AND skipped >= 0)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, link_id) - skipped)::INT AS position, t.*
FROM asked JOIN traffic_data t ON "timestamp" BETWEEN requested_at - 60 * span AND requested_at
QUALIFY position BETWEEN 1 AND size"""

LINK_REQUESTS_REPLAY = """
WITH asked AS (
    SELECT request_id, requested_at, target_id, coalesce(limit_rows, 50) AS size
    FROM api_requests WHERE endpoint = 'link' AND target_id <> '' AND size BETWEEN 0 AND 200),
pages AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC)::INT AS position,
           200 AS status, t.*
    FROM asked JOIN traffic_data t ON link_id = target_id AND "timestamp" <= requested_at
    QUALIFY position <= size)
SELECT * FROM pages
UNION ALL
SELECT request_id, 0, 404, target_id, NULL, NULL, NULL FROM asked ANTI JOIN pages USING (request_id)"""

APPROX_POPULAR_LINKS = """
SELECT target_id AS link_id, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS n_requests
FROM api_requests WHERE endpoint = 'link' AND target_id <> ''
GROUP BY target_id
QUALIFY estimated_requests * 100 >= n_requests"""
