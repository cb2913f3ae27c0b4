"""Test jobs on small inputs against hand-computed results, independently of the reference SQL."""

import datetime

import pytest

from roadpulse.catalog import discover_queries
from tests.support import (
    FRIDAY_EPOCH_S,
    assert_same_rows,
    message,
    make_reading_json,
    write_tables,
)

HOUR, DAY = 3600, 86400
FRI = datetime.date(2025, 3, 7)
SAT = datetime.date(2025, 3, 8)


def readings(link_id: str, speed_by_offset: dict) -> list[tuple]:
    """Build reading rows for a link from speeds keyed by seconds since `FRIDAY_EPOCH_S`."""
    return [
        (link_id, speed, 60, float(FRIDAY_EPOCH_S + offset_s))
        for offset_s, speed in speed_by_offset.items()
    ]


def road(link_id: str, district: str | None = "north", ends: tuple = (1, 2)) -> tuple:
    return link_id, *ends, "High Street", district, 500, 50


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_rain_effect_uses_forecast_as_of_reading_time(run):
    result_df = run(
        "rain_speed_effect",
        traffic_data=readings(
            "a", {0: 40.0, 599: 60.0, 600: 30.0, HOUR: 10.0, 2 * HOUR: 45.0}
        ),
        road_links=[road("a")],
        weather_forecasts=[
            ("north", FRIDAY_EPOCH_S - HOUR, FRIDAY_EPOCH_S, 0.0),
            ("north", FRIDAY_EPOCH_S + 600, FRIDAY_EPOCH_S, 1.0),
            ("north", FRIDAY_EPOCH_S, FRIDAY_EPOCH_S + HOUR, 2.5),
        ],
    )
    stats_by_weather = {
        "dry": (2, 50.0, 1.0),
        "light": (1, 30.0, 0.6),
        "heavy": (1, 10.0, 0.2),
        "unknown": (1, 45.0, 0.9),
    }
    assert_same_rows(
        result_df,
        [("a", weather, *stats) for weather, stats in stats_by_weather.items()],
    )


def test_grid_fill_interpolates_only_short_gaps(run):
    result_df = run(
        "speed_grid_fill",
        traffic_data=readings("a", {0: 10.0, 300: 0.0, 1500: 60.0, 5400: 20.0}),
    )
    points = [
        (10.0, "observed"),
        (30.0, "interpolated"),
        (50.0, "interpolated"),
        *[(None, "gap")] * 6,
    ]
    assert_same_rows(
        result_df,
        [
            ("a", FRIDAY_EPOCH_S + 600 * n, *point)
            for n, point in enumerate([*points, (20.0, "observed")])
        ],
    )


def test_readings_are_weighted_by_duration_across_midnight(run):
    speeds = {DAY - 7200: 10.0, DAY - 600: 50.0, DAY + 600: 20.0}
    result_df = run("daily_time_weighted_speed", traffic_data=readings("a", speeds))
    assert_same_rows(result_df, [("a", FRI, 2400.0, 20.0), ("a", SAT, 2400.0, 27.5)])


def test_rolling_window_and_speed_delta_span_day_boundaries(run):
    speeds = {DAY - HOUR - 1: 90.0, DAY - HOUR: 10.0, DAY: 30.0, 4 * DAY: 35.0}
    result_df = run("rolling_speed", traffic_data=readings("a", speeds)).drop(
        "link_id", "timestamp"
    )
    expected = [
        (90.0, 1, 90.0, None),
        (10.0, 2, 50.0, -80.0),
        (30.0, 2, 20.0, 20.0),
        (35.0, 1, 35.0, 5.0),
    ]
    assert_same_rows(result_df, expected)


def test_district_rollup_weights_link_hours_equally(run):
    rows = (
        readings("a", {0: 10.0, 1: 20.0, 2: 30.0, DAY: 50.0})
        + readings("b", {0: 80.0})
        + readings("c", {0: 10.0})
    )
    result_df = run(
        "district_speed_rollup",
        traffic_data=rows,
        road_links=[road("a"), road("b"), road("c", None)],
    )
    assert_same_rows(
        result_df,
        [
            ("district_day", "north", FRI, 2, 2, 50.0),
            ("district_day", "north", SAT, 1, 1, 50.0),
            ("district_day", None, FRI, 1, 1, 10.0),
            ("district", "north", None, 2, 3, 50.0),
            ("district", None, None, 1, 1, 10.0),
            ("all", None, None, 3, 4, 40.0),
        ],
    )


def test_recent_replay_applies_window_and_pagination_per_request(run):
    result_df = run(
        "recent_requests_replay",
        traffic_data=readings("b", {39: 1.0, 40: 2.0, 100: 3.0, 101: 4.0})
        + readings("a", {100: 5.0}),
        api_requests=[
            (1, FRIDAY_EPOCH_S + 100.0, "recent", None, 1, None, None),
            (2, FRIDAY_EPOCH_S + 101.0, "recent", None, None, 2, 2),
            (3, FRIDAY_EPOCH_S + 0.0, "recent", None, None, None, None),
            (4, FRIDAY_EPOCH_S + 101.0, "recent", None, 61, None, None),
        ],
    )
    expected = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 2.0), (2, 1, 3.0), (2, 2, 2.0)]
    assert_same_rows(result_df.select("request_id", "position", "avg_speed"), expected)


def test_link_replay_returns_history_as_of_request_time(run):
    result_df = run(
        "link_requests_replay",
        traffic_data=readings("a", {0: 1.0, 3 * DAY: 2.0, 5 * DAY: 3.0})
        + readings("a ", {DAY: 9.0}),
        api_requests=[
            (1, FRIDAY_EPOCH_S + 3.0 * DAY, "link", "a", None, None, None),
            (2, FRIDAY_EPOCH_S + 9.0 * DAY, "link", "a", None, None, 1),
            (3, FRIDAY_EPOCH_S - 1.0, "link", "a", None, None, None),
            (4, FRIDAY_EPOCH_S + 9.0 * DAY, "link", "a", None, None, 0),
        ],
    )
    expected = [
        (1, 1, 200, 2.0),
        (1, 2, 200, 1.0),
        (2, 1, 200, 3.0),
        (3, 0, 404, None),
        (4, 0, 404, None),
    ]
    assert_same_rows(
        result_df.select("request_id", "position", "status", "avg_speed"), expected
    )


def test_schema_profile_infers_field_types_from_json_literals(run):
    # Synthetic messages; the last three are malformed.
    payloads = [
        b'{"n": 3.0, "x": "NaN", "\\u0078": NaN}',
        b'{"n": 1' + b"0" * 5000 + b', "o": {"n": []}}',
        b"{}",
    ]
    payloads += [b'{"n": 1e2}', b'{"n": ', b"[" * 100_000, b"\xff"]
    result_df = run(
        "feed_schema_profile",
        topic_messages=[
            message(n, v, FRIDAY_EPOCH_S + n + 0.9) for n, v in enumerate(payloads)
        ],
    )
    assert_same_rows(
        result_df.drop("topic"),
        [
            ("n", "decimal", 2, 0.5, FRIDAY_EPOCH_S, FRIDAY_EPOCH_S + 3, True),
            ("n", "integer", 1, 0.25, FRIDAY_EPOCH_S + 1, FRIDAY_EPOCH_S + 1, False),
            ("o", "object", 1, 0.25, FRIDAY_EPOCH_S + 1, FRIDAY_EPOCH_S + 1, True),
            ("x", "non_finite", 1, 0.25, FRIDAY_EPOCH_S, FRIDAY_EPOCH_S, True),
        ],
    )


def test_out_of_range_timestamps_are_grouped_under_null_hour(run):
    rows = readings("a", {0: 10.0}) + [
        ("b", 20.0, 60, timestamp) for timestamp in (1e19, 1e300, -1e300)
    ]
    assert_same_rows(
        run("approx_active_links", traffic_data=rows),
        [(FRIDAY_EPOCH_S, 1, 1, 1), (None, 3, 1, 1)],
    )
    assert_same_rows(
        run("slowest_links_by_hour", traffic_data=rows), [(None, 1, "b", 20.0, 3)]
    )


def test_lag_and_out_of_order_messages_are_reported_per_partition(run):
    events = [
        (0, 0, 1000, 1001),
        (0, 1, 100, 1002),
        (0, 2, 2000, 1003),
        (0, 3, 1004, 1004),
        (1, 0, 500, 505),
    ]
    messages = [
        message(
            offset,
            make_reading_json("a", 1.0, 1, FRIDAY_EPOCH_S + event_time),
            FRIDAY_EPOCH_S + append_time,
            partition,
        )
        for partition, offset, event_time, append_time in events
    ]
    result_df = run("ingest_lag_report", topic_messages=messages)
    assert_same_rows(
        result_df,
        [(0, FRIDAY_EPOCH_S, 4, 1, 1, 2, 902.0), (1, FRIDAY_EPOCH_S, 1, 0, 0, 0, 5.0)],
    )


def test_link_is_fresh_for_ten_minutes_after_each_reading(run):
    rows = readings("a", dict.fromkeys([0, 300, 900, 3000])) + readings(
        "once", {0: 1.0}
    )
    assert_same_rows(
        run("reading_cadence", traffic_data=rows),
        [("a", 3, 600.0, 2100.0, 2100.0, 0.5)],
    )


def test_bottleneck_is_congested_link_without_downstream_congestion(run):
    rows = readings("bridge", {0: 5.0, HOUR: 5.0, DAY: 5.0, 2 * DAY: 50.0})
    rows += readings("ramp", {0: 5.0, HOUR: 50.0, 2 * DAY: 5.0}) + readings(
        "lane", {0: 5.0}
    )
    roads = [
        road("lane", ends=(0, 1)),
        road("ramp", ends=(1, 2)),
        road("bridge", ends=(2, 3)),
    ]
    result_df = run("recurring_bottlenecks", traffic_data=rows, road_links=roads)
    assert_same_rows(result_df, [("bridge", 3, 3, 2, 1), ("ramp", 2, 1, 1, 0)])
