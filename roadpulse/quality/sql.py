"""What the audits return, stated in DuckDB SQL. The tests compare the two."""

from roadpulse.ingest.sql import LISTED_CTE, MESSAGES_CTE, OBJECTS_CTE, POLLS_CTE

LINK_COVERAGE_AUDIT = f"""
WITH {LISTED_CTE},
mentions AS (SELECT link_id, count(*) AS n_lines FROM listed GROUP BY link_id),
seen AS (SELECT link_id, count(*) AS n, max("timestamp") AS last_seen FROM traffic_data GROUP BY link_id)
SELECT link_id, coalesce(n_lines, 0) AS times_listed, coalesce(n, 0) AS n_readings, last_seen,
       CASE WHEN n_lines IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'never_seen'
            WHEN max(last_seen) OVER () - last_seen > 3600 THEN 'stale' ELSE 'live' END AS status
FROM mentions FULL JOIN seen USING (link_id)"""

READING_CADENCE = """
WITH gaps AS (
    SELECT link_id, "timestamp" - lag("timestamp") OVER (PARTITION BY link_id ORDER BY "timestamp") AS gap
    FROM traffic_data QUALIFY gap IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link_id ORDER BY gap) AS place, count(*) OVER (PARTITION BY link_id) AS n
    FROM gaps)
SELECT link_id, count(*) AS n_gaps, min(gap) FILTER (place * 100 >= n * 50) AS p50_gap_s,
       min(gap) FILTER (place * 100 >= n * 95) AS p95_gap_s, max(gap) AS max_gap_s,
       sum(least(gap, 600)) / sum(gap) AS fresh_share
FROM ranked GROUP BY link_id"""

POLL_FAILURE_STREAKS = f"""
WITH {POLLS_CTE},
failures AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER (PARTITION BY link_id ORDER BY fetched_at, poll_id) AS streak,
           count(*) FILTER (reason IS NULL) OVER (PARTITION BY link_id) AS n_accepted
    FROM polls QUALIFY reason IS NOT NULL),
tallied AS (SELECT *, count(*) OVER (PARTITION BY link_id, streak, reason) AS n_same FROM failures)
SELECT first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id, link_id, min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch, count(*) AS n_polls, first(reason ORDER BY n_same DESC, reason) AS main_reason,
       streak < max(n_accepted) AS recovered
FROM tallied GROUP BY link_id, streak HAVING count(*) >= 3"""

INGEST_LAG_REPORT = f"""
WITH {MESSAGES_CTE},
timed AS (
    SELECT *, epoch_us(appended_at) / 1e6 - "timestamp" AS lag_s,
           max("timestamp") OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest
    FROM messages WHERE isfinite("timestamp"))
SELECT msg_partition, floor(epoch(appended_at) / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n_messages,
       count(*) FILTER (lag_s > 600) AS n_late, count(*) FILTER (lag_s < -1) AS n_early,
       count(*) FILTER ("timestamp" < newest) AS n_out_of_order, max(lag_s) AS max_lag_s
FROM timed GROUP BY msg_partition, hour_start"""

TOPIC_STORE_RECONCILE = f"""
WITH {MESSAGES_CTE},
fates AS (
    SELECT m.link_id,
           CASE WHEN t.link_id IS NULL AND m.timestamp <= (SELECT max("timestamp") FROM traffic_data) THEN 'lost'
                WHEN t.link_id IS NULL THEN 'pending'
                WHEN m.avg_speed IS NOT DISTINCT FROM t.avg_speed AND m.travel_time IS NOT DISTINCT FROM t.travel_time
                    THEN 'equal'
                ELSE 'different' END AS fate
    FROM first_messages m LEFT JOIN traffic_data t ON t.link_id = m.link_id AND t.timestamp = m.timestamp)
SELECT link_id, count(*) FILTER (fate = 'equal') AS n_equal, count(*) FILTER (fate = 'different') AS n_different,
       count(*) FILTER (fate = 'lost') AS n_lost, count(*) FILTER (fate = 'pending') AS n_pending
FROM fates GROUP BY link_id"""

STUCK_VALUE_RUNS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY link_id ORDER BY "timestamp")
              - row_number() OVER (PARTITION BY link_id, avg_speed, travel_time ORDER BY "timestamp") AS run
    FROM traffic_data WHERE isfinite(avg_speed) AND travel_time IS NOT NULL)
SELECT link_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS n_readings,
       avg_speed, travel_time
FROM numbered GROUP BY link_id, avg_speed, travel_time, run
HAVING n_readings >= 6 AND ended_at - started_at >= 1800"""

IMPLIED_LENGTH_OUTLIERS = """
WITH products AS (
    SELECT *, avg_speed * travel_time AS product, median(avg_speed * travel_time) OVER (PARTITION BY link_id) AS typical
    FROM traffic_data WHERE isfinite(avg_speed) AND avg_speed > 0 AND travel_time > 0)
SELECT link_id, avg_speed, travel_time, "timestamp",
       product / 3.6 AS implied_length_m, typical / 3.6 AS typical_length_m
FROM products WHERE product > 2 * typical OR product < typical / 2"""

FEED_SCHEMA_PROFILE = f"""
WITH {OBJECTS_CTE},
used AS (SELECT *, count(*) OVER (PARTITION BY topic) AS n_objects FROM objects WHERE object IS NOT NULL),
members AS (
    SELECT * EXCLUDE (value, body, object), unnest(json_keys(object)) AS field,
           unnest(json_extract(object, '$.*'))::VARCHAR AS content, generate_subscripts(json_keys(object), 1) AS place
    FROM used),
typed AS (
    SELECT *, CASE WHEN content[1] = '"' THEN 'string' WHEN content[1] = '{{' THEN 'object'
                   WHEN content[1] = '[' THEN 'array' WHEN content IN ('true', 'false') THEN 'boolean'
                   WHEN content = 'null' THEN 'null' WHEN content IN ('NaN', 'Infinity', '-Infinity') THEN 'non_finite'
                   WHEN regexp_full_match(content, '-?[0-9]+') THEN 'integer' ELSE 'decimal' END AS json_type
    FROM members QUALIFY place = max(place) OVER (PARTITION BY topic, msg_partition, msg_offset, field))
SELECT topic, field, json_type, count(*) AS n_messages, count(*) / any_value(n_objects) AS share,
       floor(epoch(min(appended_at)))::BIGINT AS first_seen, floor(epoch(max(appended_at)))::BIGINT AS last_seen,
       row_number() OVER (PARTITION BY topic, field ORDER BY count(*) DESC, json_type) = 1 AS is_main
FROM typed GROUP BY topic, field, json_type"""
