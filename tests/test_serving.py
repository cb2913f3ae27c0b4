import json
import time

import pytest

from roadpulse.schemas import CAMERA_SCHEMA, READING_SCHEMA, TABLE_SCHEMAS
from roadpulse.serving import cameras, queries, readings, requests
from roadpulse.serving.api import TrafficApi
from roadpulse.serving.rules import NotFound
from roadpulse.sources.store import Store
from tests.support import FRIDAY_EPOCH_S, assert_same_rows, collect_rows, run_sql

NOW = FRIDAY_EPOCH_S + 300.0
READINGS_NEWEST_FIRST = [
    ("b", 1.0, 1, NOW + 86400),
    ("a", 2.0, 2, NOW),
    ("b", None, None, NOW),
    ("a", 4.0, 4, NOW - 600),
    ("c", 5.0, 5, NOW - 600.001),
]
CAMERAS = [
    (camera_id, f"길 {camera_id}", "url", None) for camera_id in ("2", "10", "1")
]


@pytest.fixture(scope="module")
def api(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("store"))
    store.traffic.append(spark.createDataFrame(READINGS_NEWEST_FIRST, READING_SCHEMA))
    store.cameras.append(spark.createDataFrame(CAMERAS, CAMERA_SCHEMA))
    return TrafficApi(store)


def test_recent_window_has_inclusive_start_and_no_upper_bound(api):
    assert collect_rows(api.recent(now=NOW)) == [
        (i, *row) for i, row in enumerate(READINGS_NEWEST_FIRST[:4], 1)
    ]
    assert collect_rows(api.recent(limit=0, now=NOW)) == []


def test_now_defaults_to_current_time(spark):
    stored_df = spark.createDataFrame(
        [("new", 1.0, 1, time.time()), ("old", 1.0, 1, time.time() - 601)],
        READING_SCHEMA,
    )
    assert collect_rows(readings.recent(stored_df).select("link_id")) == [("new",)]


def test_paginates_before_deduplicating_by_link(api):
    page_df = api.recent(minutes=60, skip=1, limit=3, now=NOW, one_per_link=True)
    assert_same_rows(
        page_df, [(*READINGS_NEWEST_FIRST[1], 1), (*READINGS_NEWEST_FIRST[2], 2)]
    )
    assert_same_rows(api.link("a", one_per_link=True), [(*READINGS_NEWEST_FIRST[1], 1)])


def test_history_scans_older_partitions_only_when_needed(spark, tmp_path):
    store = Store(spark, tmp_path)
    daily_rows = [("daily", 1.0, day, NOW - day * 86400) for day in range(10)]
    store.traffic.append(
        spark.createDataFrame([*daily_rows, ("once", 1.0, 0, 0.0)], READING_SCHEMA)
    )
    for link, limit, n_rows, n_days in [
        ("daily", 2, 2, 2),
        ("daily", 3, 3, 8),
        ("once", 5, 1, 11),
    ]:
        page_df = TrafficApi(store).link(link, limit)
        assert [row.travel_time for row in page_df.collect()] == list(range(n_rows))
        assert len({path.split("/")[-2] for path in page_df.inputFiles()}) == n_days


def test_deep_pagination_returns_correct_page_with_distributed_sort(spark):
    stored_df = spark.range(30_000).selectExpr(
        "'a' link_id", "1D avg_speed", "1 travel_time", "double(id) timestamp"
    )
    page_df = readings.recent(stored_df, skip=20_000, limit=2, now=0)
    assert_same_rows(
        page_df.select("position", "timestamp"), [(1, 9999.0), (2, 9998.0)]
    )


@pytest.mark.parametrize(
    "arguments",
    [{"minutes": 0}, {"minutes": 61}, {"limit": 501}, {"limit": -1}, {"skip": -1}],
)
def test_recent_rejects_out_of_range_parameters(api, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        api.recent(**arguments)


@pytest.mark.parametrize("limit", [-1, 201])
def test_history_rejects_out_of_range_limit(api, limit):
    with pytest.raises(ValueError, match="limit"):
        api.link("a", limit)


def test_empty_results_raise_not_found_except_for_recent_and_stats(
    spark, api, tmp_path
):
    empty_api = TrafficApi(Store(spark, tmp_path))
    for request in (
        lambda: api.link("A"),
        lambda: api.link("a", 0),
        lambda: api.cctv_by_id("01"),
        empty_api.cctv_list,
    ):
        with pytest.raises(NotFound):
            request()
    assert collect_rows(empty_api.recent()) == collect_rows(empty_api.stats()) == []
    assert collect_rows(api.cctv_by_id("1")) == [("1", "길 1", "url")]


def test_camera_list_is_written_as_single_json_document(spark, tmp_path):
    cameras.publish_list_response(
        spark.createDataFrame(CAMERAS, CAMERA_SCHEMA), str(tmp_path / "list")
    )
    document = json.loads(
        b"".join(part.read_bytes() for part in tmp_path.glob("list/*.json"))
    )
    expected = [
        {"id": camera_id, "name": f"길 {camera_id}", "stream_url": "url"}
        for camera_id in ("1", "10", "2")
    ]
    assert document == {"message": cameras.LIST_MESSAGE, "data": expected}


def test_large_camera_list_is_published_as_single_document(spark, tmp_path):
    df = spark.range(100_001).selectExpr(
        "string(id) AS id", "'name' AS name", "'url' AS stream_url"
    )
    assert collect_rows(
        cameras.publish_list_response(df, str(tmp_path / "list")).select("n_cameras")
    ) == [(100_001,)]


def test_export_overwrites_previous_export(spark, tmp_path):
    for rows in (READINGS_NEWEST_FIRST, READINGS_NEWEST_FIRST[:1]):
        export = readings.export_histories(
            spark, spark.createDataFrame(rows, READING_SCHEMA), tmp_path
        )
    assert collect_rows(export.read()) == [("b", (READINGS_NEWEST_FIRST[0][1:],), 1, 1)]


def test_smoke_sample_returns_ten_distinct_stored_rows(spark, awkward_dir):
    sample = collect_rows(queries.smoke_sample(spark, awkward_dir))
    assert sorted(row[0] for row in sample) == list(range(1, 11))
    stored_rows = set(
        map(repr, collect_rows(run_sql(awkward_dir, "FROM traffic_data")))
    )
    assert len({repr(row[1:]) for row in sample} & stored_rows) == 10


@pytest.mark.parametrize(
    ("answer", "request_row", "times", "n_sorted"),
    [
        (
            requests.answer_recent,
            ("recent", None, 60, 3, 4),
            [500_340, 500_280, 500_280, 500_220],
            10,
        ),
        (requests.answer_recent, ("recent", None, 2, 2**31 - 1, 4), [], 6),
        (
            requests.answer_history,
            ("link", "0", None, None, 2),
            [500_400, 500_340],
            720,
        ),
    ],
)
def test_single_request_sorts_and_materializes_only_required_buckets(
    spark, monkeypatch, answer, request_row, times, n_sorted
):
    """The input is one week of per-minute readings for two links."""
    columns = (
        "string(id % 2) AS link_id",
        "1D AS avg_speed",
        "1 AS travel_time",
        "id DIV 2 * 60D AS timestamp",
    )
    row_counts = []
    original_materialize = requests.materialize

    def count_and_materialize(df, **options):
        row_counts.append(df.count())
        return original_materialize(df, **options)

    monkeypatch.setattr(requests, "materialize", count_and_materialize)
    requests_df = spark.createDataFrame(
        [(1, 500_410.0, *request_row)], TABLE_SCHEMAS["api_requests"]
    )
    page_df = answer(requests_df, spark.range(20_000).selectExpr(*columns)).orderBy(
        "position"
    )
    assert [row.timestamp for row in page_df.collect()] == times
    assert max(row_counts) == n_sorted + 1
