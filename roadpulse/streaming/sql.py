"""DuckDB reference queries for the final output of each streaming job. The tests use them as expected results."""

from roadpulse.analytics.sql import SPEEDS_CTE
from roadpulse.fusion.sql import INCIDENTS_CTE
from roadpulse.ingest.sql import MESSAGES_CTE, OBJECTS_CTE, POLLS_CTE

STREAM_INGEST = f"""
WITH {MESSAGES_CTE}
SELECT link_id, avg_speed, travel_time, "timestamp" FROM first_messages"""

STREAM_ROUTE_TOPICS = f"""
WITH {OBJECTS_CTE}
SELECT topic, make_timestamp(epoch_us(appended_at))::DATE AS day, count(object) AS n_stored,
       count(*) - count(object) AS n_quarantined
FROM objects GROUP BY ALL"""

STREAM_LATEST_STATE = f"""
WITH {MESSAGES_CTE}
SELECT link_id, avg_speed, travel_time, "timestamp"
FROM (SELECT * FROM traffic_data UNION ALL BY NAME SELECT * FROM first_messages)
QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY "timestamp" DESC, appended_at NULLS FIRST) = 1"""

INCIDENT_STATE_UPSERT = f"""
WITH {INCIDENTS_CTE}
SELECT incident_id, report_id, link_id, kind, started_at, ended_at, note, ended_at IS NULL AS is_open FROM incidents"""

STREAM_LINK_STATS = f"""
WITH {MESSAGES_CTE}
SELECT link_id, avg(avg_speed) AS avg_speed_mean, count(*) AS count FROM first_messages GROUP BY link_id"""

STREAM_SLIDING_SPEED = f"""
WITH {MESSAGES_CTE},
windowed AS (
    SELECT link_id, avg_speed, (floor("timestamp" / 600)::BIGINT - unnest(range(6))) * 600 AS window_start
    FROM first_messages
    WHERE epoch_us(appended_at) / 1e6 - "timestamp" <= 600 AND isfinite(avg_speed) AND avg_speed > 0)
SELECT link_id, window_start, count(*) AS n_readings, avg(avg_speed) AS mean_speed, min(avg_speed) AS min_speed
FROM windowed GROUP BY ALL"""

STREAM_POLL_HEALTH = f"""
WITH {POLLS_CTE}
SELECT floor(fetched_at / 600)::BIGINT * 600 AS window_start, count(*) AS n_polls,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       count(*) FILTER (reason = 'network_error') AS n_network_error,
       count(*) FILTER (reason = 'malformed') AS n_malformed,
       count(*) FILTER (reason = 'api_error') AS n_api_error,
       count(*) FILTER (reason = 'bad_number') AS n_bad_number,
       count(*) FILTER (reason = 'invalid_travel_time') AS n_invalid_travel_time,
       n_accepted / n_polls AS success_rate
FROM polls GROUP BY window_start"""

STREAM_CONGESTION_ALERTS = f"""
WITH {SPEEDS_CTE},
changes AS (
    SELECT * FROM speeds WHERE avg_speed < 20 OR avg_speed >= 30
    QUALIFY (avg_speed < 20) <> lag(avg_speed < 20, 1, false) OVER (PARTITION BY link_id ORDER BY "timestamp"))
SELECT link_id, "timestamp", avg_speed, CASE WHEN avg_speed < 20 THEN 'raised' ELSE 'cleared' END AS alert,
       count(*) FILTER (avg_speed < 20) OVER (PARTITION BY link_id ORDER BY "timestamp") AS alert_no
FROM changes"""

STREAM_SILENT_LINKS = """
SELECT link_id, "timestamp" AS silent_from,
       lead("timestamp") OVER (PARTITION BY link_id ORDER BY "timestamp") AS resumed_at,
       coalesce(resumed_at, max("timestamp") OVER ()) - "timestamp" AS silent_s
FROM traffic_data QUALIFY silent_s > 1800"""

STREAM_INCIDENT_READINGS = """
SELECT DISTINCT incident_id, t.*
FROM incident_reports r
JOIN traffic_data t ON t.link_id = r.link_id AND "timestamp" BETWEEN started_at - 1800 AND started_at + 1800"""
