import json

import pytest

from roadpulse.fusion import queries, sql
from roadpulse.fusion.causes import CAUSES
from roadpulse.schemas import FEEDS, LINK_FEEDS
from roadpulse.streaming.queries import stream_route_topics
from tests.awkward import generate_edge_case_tables
from tests.support import FRIDAY_EPOCH_S, assert_same_rows, run_sql, write_tables

HOUR = 3600
MONDAY_EPOCH_S = FRIDAY_EPOCH_S + 3 * 86400


def test_fusion_joins_each_feed_by_link_or_district_as_of_now(cramped, awkward_dir):
    tables = generate_edge_case_tables()
    now = max(reading[3] for reading in tables["traffic_data"])
    notices = [
        (row[1], json.loads(row[3]))
        for row in tables["topic_messages"]
        if b"detail" in (row[3] or b"")
    ]
    camera_links = {entry[1:] for entry in tables["camera_links"]}
    expected = []
    for link in run_sql(awkward_dir, sql.DASHBOARD_FUSION_TABLE).to_pylist():
        row = list(link.values())
        for topic in FEEDS:
            join_key = "link_id" if topic in LINK_FEEDS else "district"
            matches = {
                (notice["timestamp"], notice["detail"])
                for feed, notice in notices
                if feed == topic and notice["timestamp"] <= now
                if link[join_key] is not None and notice[join_key] == link[join_key]
            }
            row += [*reversed(max(matches, default=(None, None))), len(matches)]
        cameras = [
            camera[:3]
            for camera in tables["cctv_streams"]
            if (camera[0], link["link_id"]) in camera_links
        ]
        expected.append([*row, sorted(cameras)])
    assert any(row[-1] and row[-2] for row in expected) and any(
        notice["timestamp"] > now for _, notice in notices
    )
    assert_same_rows(queries.all_feeds_fusion(cramped, awkward_dir, now), expected)


def test_fusion_can_read_routed_feed_tables_instead_of_topic(
    spark, awkward_dir, tmp_path
):
    stream_route_topics(spark, awkward_dir, str(tmp_path / "routed"))
    empty_topic_dir = write_tables(
        tmp_path / "data", **generate_edge_case_tables() | {"topic_messages": []}
    )
    fused_df = queries.all_feeds_fusion(
        spark, empty_topic_dir, feeds=str(tmp_path / "routed")
    )
    assert_same_rows(fused_df, run_sql(awkward_dir, sql.ALL_FEEDS_FUSION))


def test_delay_is_attributed_to_injected_cause(spark, tmp_path):
    """Simulate five weekdays on consecutive links `before` and `site`; `back` is the reverse direction of `site`."""
    crash_hour = 30
    rain_hour = 62
    unexplained_hour = 100
    delays = {
        ("site", crash_hour): 300,
        ("before", crash_hour): 120,
        ("back", crash_hour): 7,
    }
    delays |= {("before", rain_hour): 20, ("site", unexplained_hour): 9}
    readings = [
        (
            link,
            30.0,
            60 + 40 * (link == "site" and hour % 24 == 8) + delays.get((link, hour), 0),
            MONDAY_EPOCH_S + hour * HOUR,
        )
        for link in ("before", "site", "back", "off the map")
        for hour in range(120)
    ]
    endpoints = {"before": (1, 2), "site": (2, 3), "back": (3, 2)}
    data_dir = write_tables(
        tmp_path,
        traffic_data=readings,
        road_links=[
            (link, *nodes, "street", "district", 500, 50)
            for link, nodes in endpoints.items()
        ],
        incident_reports=[
            (
                1,
                1,
                "site",
                "collision",
                MONDAY_EPOCH_S + crash_hour * HOUR,
                MONDAY_EPOCH_S + (crash_hour + 1) * HOUR,
                None,
            )
        ],
        weather_forecasts=[
            ("district", MONDAY_EPOCH_S, MONDAY_EPOCH_S + rain_hour * HOUR, 3.0)
        ],
    )
    assert_same_rows(
        queries.congestion_cause_attribution(spark, data_dir),
        [
            ("site", 120, 60.0, 509.0, 200.0, 300.0, 0.0, 0.0, 9.0, "incident"),
            ("before", 120, 60.0, 140.0, 0.0, 0.0, 120.0, 20.0, 0.0, "queue"),
            ("back", 120, 60.0, 7.0, 0.0, 0.0, 0.0, 0.0, 7.0, "other"),
            ("off the map", 120, 60.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_delays_by_cause_sum_to_total_delay(cramped, awkward_dir):
    total_delay_sql = """
        WITH hours AS (SELECT link_id, median(travel_time::DOUBLE) AS seconds FROM traffic_data WHERE travel_time > 0
                       GROUP BY link_id, floor("timestamp" / 3600))
        SELECT link_id, count(*), sum(greatest(seconds - free_flow, 0))
        FROM (SELECT *, quantile_cont(seconds, 0.15) OVER (PARTITION BY link_id) AS free_flow FROM hours) GROUP BY 1"""
    attributions = queries.congestion_cause_attribution(cramped, awkward_dir).collect()
    assert_same_rows(
        [(row.link_id, row.n_hours, row.lost_s) for row in attributions],
        run_sql(awkward_dir, total_delay_sql),
    )
    for row in attributions:
        cause_delays = [row[f"{cause}_s"] for cause in CAUSES]
        assert min(cause_delays) >= 0 and sum(cause_delays) == pytest.approx(row.lost_s)


@pytest.mark.parametrize(("start", "lost_later"), [(30, 50.0), (115, 0.0)])
def test_open_incident_lasts_until_link_recovers_or_until_now(
    spark, tmp_path, start, lost_later
):
    delays = dict.fromkeys(range(start, start + 5), 100) | {start + 9: 50}
    data_dir = write_tables(
        tmp_path,
        traffic_data=[
            ("site", 30.0, 60 + delays.get(hour, 0), MONDAY_EPOCH_S + hour * HOUR)
            for hour in range(120)
        ],
        incident_reports=[
            (1, 1, "site", "roadworks", MONDAY_EPOCH_S + start * HOUR + 60, None, None)
        ],
    )
    attribution_df = queries.congestion_cause_attribution(spark, data_dir)
    assert_same_rows(
        attribution_df.select("incident_s", "other_s"), [(500.0, lost_later)]
    )
