"""What the multi-step jobs return, stated in DuckDB SQL. The tests compare the two."""

from roadpulse.fusion.sql import ALL_FEEDS_FUSION
from roadpulse.ingest.sql import LISTED_CTE, MESSAGES_CTE, POLLS_CTE, SCREENED_CTE
from roadpulse.schemas import FEEDS

COLLECT_AND_PUBLISH = f"""
WITH {LISTED_CTE}, {POLLS_CTE}
SELECT link_id, avg_speed, travel_time, fetched_at AS "timestamp"
FROM polls WHERE reason IS NULL AND link_id IN (SELECT link_id FROM listed)"""

END_TO_END_REPORT = f"""
WITH {LISTED_CTE}, {POLLS_CTE}, {MESSAGES_CTE},
offered AS (
    SELECT link_id, avg_speed, travel_time, "timestamp", 0 AS stage, 0 AS turn FROM traffic_data
    UNION ALL
    SELECT link_id, avg_speed, travel_time, "timestamp", 1, 0 FROM first_messages
    UNION ALL
    SELECT link_id, avg_speed, TRY_CAST(travel_time AS INT), fetched_at, 2, poll_id
    FROM polls WHERE reason IS NULL AND length(link_id) <= 50 AND link_id IN (SELECT link_id FROM listed)),
kept AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY link_id, "timestamp" ORDER BY stage, turn) = 1)
SELECT link_id, count(*) AS count, count(*) FILTER (stage > 0) AS n_new,
       count(*) - count(travel_time) AS n_without_travel_time, avg(avg_speed) AS avg_speed_mean
FROM kept GROUP BY link_id"""

STREAM_INGEST_RESTART = f"""
WITH {SCREENED_CTE}
SELECT *, false AS is_new FROM traffic_data
UNION ALL
SELECT link_id, avg_speed, travel_time, "timestamp", true FROM screened WHERE reason IS NULL"""

FEEDS_TO_DASHBOARD = f"""
WITH final_store AS ({STREAM_INGEST_RESTART}),
fused AS ({ALL_FEEDS_FUSION.replace("traffic_data", "final_store")})
SELECT request_id, if(link_id IS NULL, 404, 200) AS status, target_id AS link_id, avg_speed, travel_time, "timestamp",
       road_name, district, open_incidents, rain_mm, len(cameras) AS n_cameras,
       {" + ".join(f"{feed}_count" for feed in FEEDS.values())} AS n_notices,
       greatest({", ".join(f"{feed}_at" for feed in FEEDS.values())}) AS last_notice_at
FROM api_requests LEFT JOIN fused ON link_id = target_id WHERE endpoint = 'link' AND target_id <> ''
"""

QUARANTINE_REPAIR = f"""
WITH {MESSAGES_CTE},
unwrapped AS (
    SELECT msg_partition, msg_offset, appended_at, CASE WHEN json_valid(body) THEN body END AS valid,
           if(json_array_length(valid) = 1, (valid -> 0)::VARCHAR, valid) AS content
    FROM objects SEMI JOIN (FROM messages WHERE key_fault = 'null_key') USING (msg_partition, msg_offset)
    WHERE topic = 'realtime-traffic'),
listed AS (
    SELECT *, list_reverse([lower(name) FOR name IN json_keys(content)]) AS names,
           list_reverse(json_extract(content, '$.*')) AS parts
    FROM unwrapped),
repaired AS (
    SELECT msg_partition, msg_offset, appended_at, parts[list_position(names, 'link_id')] ->> '$' AS link_id,
           TRY_CAST(parts[list_position(names, 'avg_speed')] || '' AS DOUBLE) AS avg_speed,
           TRY_CAST(regexp_extract(parts[list_position(names, 'travel_time')], '^-?[0-9]+$') AS INT) AS travel_time,
           TRY_CAST(parts[list_position(names, 'timestamp')] || '' AS DOUBLE) AS stamp,
           if(isfinite(stamp), stamp, epoch_us(appended_at) / 1e6) AS "timestamp"
    FROM listed WHERE length(link_id) <= 50),
judged AS (
    SELECT msg_partition, msg_offset, link_id, r.avg_speed, r.travel_time, "timestamp",
           is_new IS NULL AND row_number() OVER (PARTITION BY link_id, "timestamp"
                                                 ORDER BY appended_at, msg_partition, msg_offset) = 1 AS is_first
    FROM repaired r LEFT JOIN ({STREAM_INGEST_RESTART}) USING (link_id, "timestamp"))
SELECT msg_partition, msg_offset,
       CASE is_first WHEN true THEN 'inserted' WHEN false THEN 'duplicate' ELSE 'unrepairable' END AS outcome,
       link_id, avg_speed, travel_time, "timestamp"
FROM unwrapped LEFT JOIN judged USING (msg_partition, msg_offset)"""

CAMERA_STORE_INIT = """
SELECT id, name, stream_url, false AS inserted, created_at IS NOT NULL AS has_created_at FROM cctv_streams
UNION ALL
SELECT id, name, stream_url, true, true
FROM cctv_load_rows ANTI JOIN cctv_streams USING (id)
WHERE length(id) <= 50 AND length(name) <= 100 AND stream_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1"""

DATABASE_APPEND = """
SELECT link_id, count(*) AS n_rows, count(*) FILTER (isfinite(avg_speed)) AS n_finite_speeds,
       sum(avg_speed) FILTER (isfinite(avg_speed)) AS speed_sum, sum(travel_time)::BIGINT AS travel_time_sum,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM traffic_data GROUP BY link_id"""

BACKFILL_DAILY_STORE = f"""
WITH {POLLS_CTE},
offered AS (
    SELECT link_id, travel_time, "timestamp", NULL AS poll_id FROM traffic_data
    UNION ALL
    SELECT link_id, TRY_CAST(travel_time AS INT), fetched_at, poll_id FROM polls WHERE reason IS NULL),
kept AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY link_id, "timestamp" ORDER BY poll_id NULLS FIRST) = 1)
SELECT DATE '1970-01-01' + floor("timestamp" / 86400)::INT AS day, count(*) AS n_readings, count(poll_id) AS n_added,
       count(DISTINCT link_id) AS n_links, sum(travel_time)::BIGINT AS travel_time_sum
FROM kept GROUP BY day"""

RETENTION_ROLLUP = """
WITH old AS (
    SELECT *, CASE WHEN isfinite(avg_speed) THEN avg_speed END AS speed
    FROM traffic_data WHERE "timestamp" < (SELECT (floor(max("timestamp") / 3600) - 48) * 3600 FROM traffic_data))
SELECT link_id, floor("timestamp" / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n_readings,
       count(speed) AS n_speeds, sum(speed) AS speed_sum, min(speed) AS speed_min, max(speed) AS speed_max,
       count(travel_time) AS n_travel_times, sum(travel_time)::BIGINT AS travel_time_sum
FROM old GROUP BY link_id, hour_start"""
