"""What the exact analyses return, stated in DuckDB SQL. The tests compare the two."""

SPEEDS_CTE = """
speeds AS (
    SELECT link_id, "timestamp", avg_speed, floor("timestamp" / 3600)::BIGINT * 3600 AS hour_start,
           make_timestamp(hour_start * 1000000)::DATE AS day,
           hour(make_timestamp(hour_start * 1000000))::INT AS hour_of_day,
           CASE WHEN isodow(day) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM traffic_data WHERE isfinite(avg_speed) AND avg_speed > 0)"""

SPEED_PROFILE = f"""
WITH {SPEEDS_CTE}
SELECT link_id, day_type, hour_of_day, count(*) AS n_readings, avg(avg_speed) AS mean_speed,
       median(avg_speed) AS median_speed, stddev_samp(avg_speed) AS stddev_speed
FROM speeds GROUP BY ALL"""

SPEED_ANOMALIES = f"""
WITH {SPEEDS_CTE},
centred AS (
    SELECT *, median(avg_speed) OVER (PARTITION BY link_id, day_type, hour_of_day) AS typical_speed FROM speeds)
SELECT link_id, "timestamp", avg_speed, typical_speed, median(abs(avg_speed - typical_speed)) OVER slot AS spread,
       CASE WHEN avg_speed < typical_speed THEN 'slow' ELSE 'fast' END AS direction
FROM centred
WINDOW slot AS (PARTITION BY link_id, day_type, hour_of_day)
QUALIFY count(*) OVER slot >= 10 AND spread > 0 AND abs(avg_speed - typical_speed) > 6 * spread"""

SLOWEST_LINKS_BY_HOUR = f"""
WITH {SPEEDS_CTE}
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY median(avg_speed), link_id)::INT AS position,
       link_id, median(avg_speed) AS median_speed, count(*) AS n_readings
FROM speeds GROUP BY hour_start, link_id HAVING count(*) >= 3
QUALIFY position <= 10"""

TRAVEL_TIME_RELIABILITY = """
WITH ranked AS (
    SELECT link_id, travel_time, row_number() OVER (PARTITION BY link_id ORDER BY travel_time) AS place,
           count(*) OVER (PARTITION BY link_id) AS n
    FROM traffic_data WHERE travel_time > 0)
SELECT link_id, count(*) AS n_readings, min(travel_time) FILTER (place * 100 >= n * 10) AS p10_s,
       min(travel_time) FILTER (place * 100 >= n * 50) AS p50_s,
       min(travel_time) FILTER (place * 100 >= n * 95) AS p95_s,
       (p95_s - p50_s) / p50_s AS buffer_index, p95_s / p10_s AS planning_index
FROM ranked GROUP BY link_id"""

ROLLING_SPEED = f"""
WITH {SPEEDS_CTE}
SELECT link_id, "timestamp", avg_speed, count(*) OVER last_hour AS n_window,
       avg(avg_speed) OVER last_hour AS rolling_mean,
       avg_speed - lag(avg_speed) OVER (PARTITION BY link_id ORDER BY "timestamp") AS speed_change
FROM speeds
WINDOW last_hour AS (PARTITION BY link_id ORDER BY "timestamp" RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)"""

DAILY_TIME_WEIGHTED_SPEED = f"""
WITH {SPEEDS_CTE},
spans AS (
    SELECT *, least(lead("timestamp") OVER (PARTITION BY link_id ORDER BY "timestamp"), "timestamp" + 1800) AS until,
           epoch(day) + 86400 AS midnight
    FROM speeds),
parts AS (
    SELECT link_id, day, avg_speed, least(until, midnight) - "timestamp" AS held FROM spans
    UNION ALL
    SELECT link_id, day + 1, avg_speed, until - midnight FROM spans)
SELECT link_id, day, sum(held) AS covered_s, sum(avg_speed * held) / sum(held) AS mean_speed
FROM parts WHERE held > 0 GROUP BY ALL"""

SPEED_GRID_FILL = f"""
WITH {SPEEDS_CTE},
grid AS (
    SELECT link_id,
           600 * unnest(generate_series(ceil(min("timestamp") / 600)::BIGINT, floor(max("timestamp") / 600)::BIGINT))
               AS grid_time
    FROM speeds GROUP BY link_id),
bracketed AS (
    SELECT g.*, a.timestamp AS t0, a.avg_speed AS v0, b.timestamp AS t1, b.avg_speed AS v1
    FROM grid g
    ASOF JOIN speeds a ON a.link_id = g.link_id AND a.timestamp <= g.grid_time
    ASOF JOIN speeds b ON b.link_id = g.link_id AND b.timestamp >= g.grid_time)
SELECT link_id, grid_time,
       CASE WHEN t0 = t1 THEN v0 WHEN t1 - t0 <= 3600 THEN v0 + (v1 - v0) * (grid_time - t0) / (t1 - t0) END AS speed,
       CASE WHEN t0 = t1 THEN 'observed' WHEN t1 - t0 <= 3600 THEN 'interpolated' ELSE 'gap' END AS source
FROM bracketed"""

CONGESTION_EPISODES = f"""
WITH {SPEEDS_CTE},
marked AS (
    SELECT *, lag(avg_speed) OVER by_time < 20 AND "timestamp" - lag("timestamp") OVER by_time <= 1800 AS continues
    FROM speeds WINDOW by_time AS (PARTITION BY link_id ORDER BY "timestamp")),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY link_id ORDER BY "timestamp") AS episode
    FROM marked WHERE avg_speed < 20)
SELECT link_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS n_readings,
       min(avg_speed) AS min_speed
FROM numbered GROUP BY link_id, episode HAVING ended_at - started_at >= 1200"""
