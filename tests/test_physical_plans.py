"""Check physical plans for performance problems that timing on small datasets cannot reveal."""

import pytest

from roadpulse.analytics import queries as analytics
from roadpulse.ingest.messages import decode_messages, deduplicate_by_arrival
from roadpulse.ingest.queries import cycle_yield
from roadpulse.models.queries import speed_imputation
from roadpulse.serving import queries as serving
from roadpulse.serving.api import TrafficApi
from roadpulse.sources.datasets import load
from roadpulse.sources.store import Store
from roadpulse.streaming.collector import Collector
from tests.support import FRIDAY_EPOCH_S, get_physical_plan, track_rows_read


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (serving.recent_page, "GreaterThanOrEqual(timestamp,"),
        (serving.link_history, "EqualTo(link_id,"),
    ],
)
def test_paginated_queries_push_down_filters_and_avoid_global_sort(
    verbose, awkward_dir, query, pushed
):
    plan = get_physical_plan(query(verbose, awkward_dir))
    assert pushed in plan and "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_recent_page_prunes_store_day_partitions(verbose, awkward_dir, tmp_path):
    store = Store(verbose, tmp_path)
    store.traffic.append(load(verbose, awkward_dir, "traffic_data"))
    now = FRIDAY_EPOCH_S + 4 * 86400
    page_dfs = serving.recent_page(verbose, store.path, now=now), serving.recent_page(
        verbose, store.path
    )
    for page_df in (TrafficApi(store).recent(now=now), *page_dfs):
        assert {path.split("/")[-2] for path in page_df.inputFiles()} == {
            "day=2025-03-10",
            "day=2025-03-11",
        }
        assert "GreaterThanOrEqual(timestamp," in get_physical_plan(page_df)
    assert serving.recent_latest_per_link(
        verbose, store.path, now=now + 86400
    ).isEmpty()


def test_link_stats_prunes_columns_and_partially_aggregates_before_shuffle(
    verbose, awkward_dir
):
    plan = get_physical_plan(serving.link_stats(verbose, awkward_dir))
    assert "ReadSchema: struct<link_id:string,avg_speed:double>" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_avg"
    )


def test_sample_per_link_applies_group_limit_before_shuffle(verbose, awkward_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        analytics.sample_per_link(verbose, awkward_dir)
    )


def test_filters_do_not_duplicate_parser_evaluation(verbose, awkward_dir):
    decode_plan = get_physical_plan(
        deduplicate_by_arrival(
            decode_messages(load(verbose, awkward_dir, "topic_messages"))
        )
    )
    assert decode_plan.count("from_json(StructField(link_id") == 1
    assert (
        get_physical_plan(cycle_yield(verbose, awkward_dir)).count("ArrowEvalPython")
        == 1
    )


def test_collector_drops_unlisted_links_before_parsing(verbose, awkward_dir, tmp_path):
    (tmp_path / "links.txt").write_text("a")
    collector = Collector(verbose, tmp_path, str(tmp_path / "links.txt"), broker=None)
    plan = get_physical_plan(
        collector.outcomes(load(verbose, awkward_dir, "poll_responses"))
    )
    assert (
        plan.index("ArrowEvalPython")
        < plan.index("RLIKE(payload")
        < plan.index("LeftSemi")
    )


@pytest.mark.parametrize("query", [analytics.rolling_speed, speed_imputation])
def test_order_dependent_jobs_scan_input_fewer_than_three_times(
    spark, sample_dir, query
):
    with track_rows_read(spark) as rows_read_by_stage:
        query(spark, sample_dir).write.format("noop").mode("append").save()
    assert (
        1
        < sum(rows_read_by_stage) / load(spark, sample_dir, "traffic_data").count()
        < 3
    )
