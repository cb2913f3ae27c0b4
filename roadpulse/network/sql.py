"""What the graph jobs with a single right answer return, stated in DuckDB SQL. The tests compare the two."""

from roadpulse.analytics.sql import SPEEDS_CTE
from roadpulse.fusion.sql import INCIDENTS_CTE

INCIDENT_UPSTREAM_REACH = f"""
WITH RECURSIVE {INCIDENTS_CTE},
links AS (SELECT * FROM road_links WHERE from_node IS NOT NULL AND to_node IS NOT NULL AND length_m > 0),
walks(own_link, node, metres) AS (
    SELECT link_id, from_node, 0::BIGINT FROM links WHERE link_id IN (SELECT link_id FROM incidents)
    UNION
    SELECT own_link, from_node, metres + length_m FROM walks JOIN links ON to_node = node
    WHERE metres + length_m <= 1000)
SELECT incident_id, l.link_id, min(metres) AS distance_m
FROM incidents i JOIN walks ON own_link = i.link_id JOIN links l ON l.to_node = node AND l.link_id <> own_link
GROUP BY ALL"""

INCIDENT_DETOURS = f"""
WITH RECURSIVE {INCIDENTS_CTE},
links AS (SELECT * FROM road_links WHERE from_node <> to_node AND length_m > 0),
closed AS (SELECT l.*, count(*) AS n_incidents FROM links l JOIN incidents USING (link_id) GROUP BY ALL),
walks(closed_link, node, metres) USING KEY (closed_link, node) AS (
    SELECT link_id, from_node, 0::BIGINT FROM closed
    UNION ALL
    SELECT w.closed_link, to_node, min(w.metres + length_m)
    FROM walks w
    JOIN links ON from_node = w.node AND link_id <> w.closed_link
    LEFT JOIN recurring.walks known ON known.closed_link = w.closed_link AND known.node = to_node
    WHERE w.metres + length_m < coalesce(known.metres, 3001)
    GROUP BY ALL)
SELECT link_id, n_incidents, metres AS detour_m, metres - length_m AS extra_m
FROM closed LEFT JOIN walks ON closed_link = link_id AND node = to_node"""

JAMMED_CTE = f"""{SPEEDS_CTE},
jammed AS (
    SELECT hour_start, link_id, from_node, to_node FROM speeds JOIN road_links USING (link_id)
    GROUP BY ALL HAVING 2 * count(*) FILTER (avg_speed < 20) > count(*))"""

RECURRING_BOTTLENECKS = f"""
WITH {JAMMED_CTE},
placed AS (
    SELECT link_id, hour_start,
           NOT EXISTS (FROM jammed a WHERE a.hour_start = j.hour_start AND a.from_node = j.to_node
                       AND a.to_node <> a.from_node AND a.to_node IS DISTINCT FROM j.from_node) AS is_head,
           EXISTS (FROM jammed b WHERE b.hour_start = j.hour_start AND b.to_node = j.from_node
                   AND b.from_node <> b.to_node AND b.from_node IS DISTINCT FROM j.to_node) AS jam_behind
    FROM jammed j)
SELECT link_id, count(*) AS n_jammed_hours, count(*) FILTER (is_head) AS n_head_hours,
       count(DISTINCT floor(hour_start / 86400)) FILTER (is_head) AS n_head_days,
       count(*) FILTER (is_head AND jam_behind) AS n_spillback_hours
FROM placed GROUP BY link_id HAVING n_head_hours > 0"""

CONGESTION_CLUSTERS = f"""
WITH RECURSIVE {JAMMED_CTE},
ends AS (SELECT hour_start, link_id, unnest([from_node, to_node]) AS node FROM jammed),
touching AS (
    SELECT DISTINCT hour_start, a.link_id, b.link_id AS next_link FROM ends a JOIN ends b USING (hour_start, node)),
reach(hour_start, origin, link_id) AS (
    SELECT hour_start, link_id, link_id FROM jammed
    UNION
    SELECT hour_start, origin, next_link FROM reach JOIN touching USING (hour_start, link_id))
SELECT hour_start, link_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""

NETWORK_STRONG_COMPONENTS = """
WITH RECURSIVE
links AS (SELECT from_node, to_node FROM road_links WHERE from_node IS NOT NULL AND to_node IS NOT NULL),
reach(origin, node) AS (
    SELECT node, node FROM (SELECT unnest([from_node, to_node]) AS node FROM links)
    UNION
    SELECT origin, to_node FROM reach JOIN links ON from_node = node),
members AS (
    SELECT there.origin AS node_id, min(there.node) AS component_id, count(*) AS component_size
    FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin
    GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY component_size DESC, component_id) = 1 AS in_main FROM members"""
