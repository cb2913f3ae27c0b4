"""What the fusion jobs return, stated in DuckDB SQL. The tests compare the two."""

from roadpulse.analytics.sql import SPEEDS_CTE
from roadpulse.ingest.sql import OBJECTS_CTE
from roadpulse.schemas import FEEDS, LINK_FEEDS

INCIDENTS_CTE = """
incidents AS (
    SELECT * FROM incident_reports QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY report_id DESC) = 1)"""

FORECASTS_CTE = "forecasts AS (SELECT * FROM weather_forecasts WHERE isfinite(rain_mm) AND rain_mm >= 0)"

DASHBOARD_FUSION_TABLE = f"""
WITH {INCIDENTS_CTE}, {FORECASTS_CTE},
latest AS (
    SELECT *, max("timestamp") OVER () AS moment FROM traffic_data
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY "timestamp" DESC) = 1)
SELECT l.link_id, avg_speed, travel_time, "timestamp", road_name, district,
       (SELECT count(*) FROM incidents i
        WHERE i.link_id = l.link_id AND started_at <= moment AND coalesce(ended_at > moment, true)) AS open_incidents,
       (SELECT rain_mm FROM forecasts f
        WHERE f.district = r.district AND hour_start = floor(moment / 3600) * 3600 AND issued_at <= moment
        ORDER BY issued_at DESC, f.rain_mm DESC LIMIT 1) AS rain_mm
FROM latest l LEFT JOIN road_links r ON r.link_id = l.link_id"""

_FEED_COLUMNS = ", ".join(
    f"""(max((sent_at, detail)) FILTER (topic = '{topic}'))[2] AS {feed}_detail,
       max(sent_at) FILTER (topic = '{topic}') AS {feed}_at, count(*) FILTER (topic = '{topic}') AS {feed}_count"""
    for topic, feed in FEEDS.items()
)

ALL_FEEDS_FUSION = f"""
WITH {OBJECTS_CTE},
notices AS (
    SELECT DISTINCT topic, topic IN {tuple(LINK_FEEDS)} AS by_link,
           object ->> if(by_link, 'link_id', 'district') AS place,
           TRY_CAST((object -> 'timestamp') || '' AS DOUBLE) AS sent_at, object ->> 'detail' AS detail
    FROM objects WHERE topic IN {tuple(FEEDS)} AND isfinite(sent_at)),
noticed AS (
    SELECT links.*, {_FEED_COLUMNS}
    FROM ({DASHBOARD_FUSION_TABLE}) links LEFT JOIN notices ON place = if(by_link, link_id, district) GROUP BY ALL)
SELECT *, coalesce((SELECT list({{'id': id, 'name': name, 'stream_url': stream_url}} ORDER BY id) FROM cctv_streams
                    WHERE id IN (SELECT camera_id FROM camera_links c WHERE c.link_id = n.link_id)), []) AS cameras
FROM noticed n"""

INCIDENT_SPEED_IMPACT = f"""
WITH {INCIDENTS_CTE}, {SPEEDS_CTE}
SELECT incident_id, i.link_id, kind,
       count(*) FILTER ("timestamp" < started_at) AS n_before,
       avg(avg_speed) FILTER ("timestamp" < started_at) AS mean_before,
       count(*) FILTER ("timestamp" >= started_at) AS n_during,
       avg(avg_speed) FILTER ("timestamp" >= started_at) AS mean_during,
       mean_during / mean_before AS speed_ratio
FROM incidents i
LEFT JOIN speeds s ON s.link_id = i.link_id AND "timestamp" >= started_at - 3600 AND "timestamp" < ended_at
WHERE i.link_id IS NOT NULL AND ended_at > started_at
GROUP BY incident_id, i.link_id, kind"""

RAIN_SPEED_EFFECT = f"""
WITH {SPEEDS_CTE}, {FORECASTS_CTE},
rained_on AS (
    SELECT s.link_id, avg_speed,
           CASE WHEN rain_mm IS NULL THEN 'unknown' WHEN rain_mm = 0 THEN 'dry' WHEN rain_mm < 2.5 THEN 'light'
                ELSE 'heavy' END AS weather
    FROM speeds s
    LEFT JOIN road_links r ON r.link_id = s.link_id
    LEFT JOIN forecasts f ON f.district = r.district AND f.hour_start = s.hour_start AND issued_at <= "timestamp"
    QUALIFY row_number() OVER (PARTITION BY s.link_id, "timestamp" ORDER BY issued_at DESC, rain_mm DESC) = 1),
means AS (SELECT link_id, weather, count(*) AS n_readings, avg(avg_speed) AS mean_speed FROM rained_on GROUP BY ALL)
SELECT m.*, m.mean_speed / dry.mean_speed AS ratio_to_dry
FROM means m LEFT JOIN means dry ON dry.link_id = m.link_id AND dry.weather = 'dry'"""

ROAD_TRAVEL_TIME = """
WITH roads AS (
    SELECT link_id, road_name, count(*) OVER (PARTITION BY road_name) AS n_links
    FROM road_links WHERE road_name IS NOT NULL),
hours AS (
    SELECT link_id, floor("timestamp" / 3600)::BIGINT * 3600 AS hour_start, median(travel_time::DOUBLE) AS seconds
    FROM traffic_data WHERE travel_time > 0 GROUP BY ALL)
SELECT road_name, hour_start, n_links, count(*) AS n_measured, sum(seconds) AS travel_time_s,
       count(*) = n_links AS complete
FROM roads JOIN hours USING (link_id) GROUP BY road_name, hour_start, n_links"""

DISTRICT_SPEED_ROLLUP = f"""
WITH {SPEEDS_CTE},
hours AS (
    SELECT link_id, district, day, hour_start, avg(avg_speed) AS speed
    FROM speeds JOIN road_links USING (link_id) GROUP BY ALL)
SELECT CASE grouping(district, day) WHEN 0 THEN 'district_day' WHEN 1 THEN 'district' ELSE 'all' END AS level,
       district, day, count(DISTINCT link_id) AS n_links, count(*) AS n_link_hours, avg(speed) AS mean_speed
FROM hours GROUP BY ROLLUP (district, day) HAVING count(*) > 0"""

NEIGHBOUR_SPEED_CORRELATION = f"""
WITH {SPEEDS_CTE},
hours AS (
    SELECT link_id, from_node, to_node, hour_start, median(avg_speed) AS speed
    FROM speeds JOIN road_links USING (link_id) GROUP BY ALL)
SELECT a.link_id, b.link_id AS next_link_id, count(*) AS n_hours,
       CASE WHEN min(a.speed) < max(a.speed) AND min(b.speed) < max(b.speed) THEN corr(a.speed, b.speed) END
           AS correlation
FROM hours a JOIN hours b ON b.from_node = a.to_node AND b.hour_start = a.hour_start AND b.link_id <> a.link_id
GROUP BY a.link_id, b.link_id HAVING count(*) >= 24"""
