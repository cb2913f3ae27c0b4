"""Test the skew-safe operators against plain Python loops, with thresholds low enough to split every key."""

import math
import random
import re
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import sequences
from roadpulse.operators.intervals import aggregate_over_intervals
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.quantiles import (
    exact_median,
    exact_percentiles,
    with_median_and_mad,
)
from roadpulse.operators.ranking import number_rows, top_per_key
from roadpulse.operators.runs import find_runs
from roadpulse.operators.skew import (
    SALT,
    SLICE,
    split_skewed_keys,
    with_salts,
    with_slices,
    with_sorted_slices,
)
from roadpulse.settings import SLICE_ROWS
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "key string, time double, value double"


def _generate_series():
    """Generate time-ordered series for a hot key with a burst, a sparse key and a single-row key."""
    rng = random.Random(0)
    times_by_key = {
        "busy": {rng.randrange(-300, 900) * 300.0 for _ in range(500)}
        | {86400 + n / 8 for n in range(-20, 20)},
        "sparse": {rng.uniform(0, 4e6) for _ in range(11)},
        "single": {7.0},
    }
    values = [1.0] * 12 + [2.5] * 6 + [1e-9, 1e18]
    return {
        key: [(time, rng.choice(values)) for time in sorted(times)]
        for key, times in times_by_key.items()
    }


SERIES = _generate_series()
ROWS = [(key, *point) for key, points in SERIES.items() for point in points]


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(session):
    return session.createDataFrame(random.Random(1).sample(ROWS, len(ROWS)), SCHEMA)


def test_previous_and_next(rows):
    result_df = sequences.with_next(
        sequences.with_previous(rows, "key", "time", was="value"),
        "key",
        "time",
        until="time",
    )
    expected = [
        (key, *point, before[1], after[0])
        for key, points in SERIES.items()
        for before, point, after in zip(
            [(None, None), *points], points, [*points[1:], (None, None)]
        )
    ]
    assert_same_rows(result_df, expected)


def test_nearest_values_skip_nulls_over_any_distance(rows):
    sparse_df = rows.withColumn("value", F.expr("if(value > 100, value, NULL)"))
    expected = []
    for key, time, _ in ROWS:
        non_null = [point for point in SERIES[key] if point[1] > 100]
        before = max((point for point in non_null if point[0] < time), default=None)
        expected.append(
            (
                key,
                time,
                before,
                min((point for point in non_null if point[0] > time), default=None),
            )
        )
    assert_same_rows(
        sequences.with_nearest_values(sparse_df, "key", "time", "value").drop("value"),
        expected,
    )


def test_running_aggregates(rows):
    aggregates = {"n": (F.sum, F.lit(1)), "least": (F.min, F.col("value"))}
    expected = [
        (key, *point, index + 1, min(value for _, value in points[: index + 1]))
        for key, points in SERIES.items()
        for index, point in enumerate(points)
    ]
    assert_same_rows(
        sequences.with_running_aggregates(rows, ["key"], "time", aggregates), expected
    )


@pytest.mark.parametrize("length", [3600, 100_000])
def test_rolling_sum_is_inclusive_and_unaffected_by_outliers_outside_window(
    rows, length
):
    expected = []
    for key, time, value in ROWS:
        window = [
            other_value
            for other_time, other_value in SERIES[key]
            if time - length <= other_time <= time
        ]
        expected.append((key, time, value, len(window), math.fsum(window)))
    assert_same_rows(
        sequences.with_rolling_sum(rows, "key", "time", "value", length), expected
    )


@pytest.mark.parametrize("max_gap", [None, 900])
def test_runs_are_merged_across_slices(rows, max_gap):
    expected = []
    for key, points in SERIES.items():
        runs = []
        for time, value in points:
            if (
                not runs
                or runs[-1][-1][1] != value
                or time - runs[-1][-1][0] > (max_gap or math.inf)
            ):
                runs.append([])
            runs[-1].append((time, value))
        filtered_runs = [run for run in runs if len(run) != 2]
        expected += [
            (key, run[0][1], run[0][0], run[-1][0], len(run), run is runs[-1])
            for run in filtered_runs
        ]
    assert_same_rows(
        find_runs(
            rows, "key", "time", ["value"], F.col("n_rows") != 2, max_gap=max_gap
        ),
        expected,
    )


@pytest.mark.parametrize("n_rows", [1000, 3000])
def test_find_runs_scales_partition_count_with_row_count(spark, n_rows):
    session = spark.newSession()
    session.conf.set("spark.roadpulse.taskRows", "100")
    df = session.range(n_rows).selectExpr(
        "id DIV 10 AS key", "id % 10 AS time", "greatest(id % 10, 2) AS value"
    )
    runs_df = find_runs(df, "key", "time", ["value"], F.col("n_rows") > 1)
    assert re.search(
        rf"hashpartitioning\(key#\w+, {SLICE}#\w+, {n_rows // 100}\)",
        get_physical_plan(runs_df),
    )
    assert_same_rows(runs_df, [(key, 2, 0, 2, 3, False) for key in range(n_rows // 10)])


def test_percentiles_are_exact_for_every_group_size(session):
    rng = random.Random(0)
    groups = {
        n: sorted(
            rng.choice([rng.randrange(9), rng.randrange(2**31)]) for _ in range(n)
        )
        for n in range(1, 125)
    }
    df = session.createDataFrame(
        [(n, value) for n, values in groups.items() for value in values], "n int, v int"
    )
    assert_same_rows(
        exact_median(df, ["n"], "v", "median", F.max("v").alias("most")),
        [
            (n, n, values[-1], float(statistics.median(values)))
            for n, values in groups.items()
        ],
    )
    assert_same_rows(
        exact_percentiles(df, ["n"], "v", {"low": 10, "middle": 50, "high": 95}),
        [
            (n, n, *(values[(n * p + 99) // 100 - 1] for p in (10, 50, 95)))
            for n, values in groups.items()
        ],
    )


def test_group_median_and_mad_are_added_to_every_row(rows):
    expected = []
    for key, points in SERIES.items():
        median = statistics.median(time for time, _ in points if time >= 0)
        deviations = {time: abs(time - median) for time, _ in points if time >= 0}
        mad = statistics.median(deviations.values())
        expected += [(key, time, len(deviations), median, mad) for time in deviations]
    assert_same_rows(
        with_median_and_mad(rows.drop("value").where("time >= 0"), ["key"], "time"),
        expected,
    )


def test_aggregate_over_intervals(session, rows):
    rng = random.Random(2)
    starts = [
        (
            rng.choice(["busy"] * 5 + ["sparse", "absent"]),
            rng.randrange(-400, 900) * 300.0,
        )
        for _ in range(200)
    ]
    intervals = {
        (key, start, start + rng.choice([0, 300, 3600, 500_000]))
        for key, start in starts
    }
    expected = []
    for key, start, end in intervals:
        values = [value for time, value in SERIES.get(key, []) if start <= time < end]
        expected.append(
            (key, start, end, len(values), math.fsum(values) if values else None)
        )
    intervals_df = session.createDataFrame(
        list(intervals), "key string, start double, end double"
    )
    assert_same_rows(
        aggregate_over_intervals(rows, intervals_df, "key", "time", "value"), expected
    )


def test_rows_are_numbered_without_gaps(session, rows):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_rows = collect_rows(number_rows(rows, [F.desc("time"), "key"], "n"))
    finally:
        session.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = sorted(ROWS, key=lambda row: (-row[1], row[0]))
    assert_same_rows(numbered_rows, [(*row, n) for n, row in enumerate(sorted_rows, 1)])


@pytest.mark.parametrize("count", [3, 1500])
def test_top_rows_per_key(spark, count):
    top_df = top_per_key(
        spark.range(4000).withColumn("key", F.col("id") < 2),
        ["key"],
        [F.desc("id")],
        count,
    )
    assert_same_rows(
        top_df,
        [
            (1, True, 1),
            (0, True, 2),
            *((4000 - n, False, n) for n in range(1, count + 1)),
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(session, rows, how):
    facts_df = rows.union(
        session.createDataFrame([(None, float(n), 0.0) for n in range(30)], SCHEMA)
    )
    lookup_df = session.createDataFrame(
        [("busy", 1), ("busy", 2), ("single", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        join_lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, cramped):
    for session, is_salted in ((spark, False), (cramped, True)):
        plan = get_physical_plan(
            join_lookup(
                session.range(90).selectExpr("id % 2 AS id"), session.range(3), ["id"]
            )
        )
        assert (SALT in plan, "SortMergeJoin" in plan) == (is_salted, is_salted)


def test_hot_key_is_split_evenly(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id / 300 AS time"
    )
    slices = collect_rows(
        with_slices(df, ["key"], "time")
        .groupBy("key", SLICE)
        .agg(F.count("*"), F.min("time"))
    )
    assert max(size for _, _, size, _ in slices) <= 21_000
    assert Counter(key for key, *_ in slices)[5] == 1
    for _, key_slices in groupby(sorted(slices), key=lambda row: row[0]):
        starts = [start for *_, start in key_slices]
        assert starts == sorted(starts)

    salted_df, _ = with_salts(df, df.select("key").distinct(), ["key"])
    assert (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] <= 21_000
    )

    unskewed_df, skewed_df = split_skewed_keys(df, ["key"])
    assert (unskewed_df.count(), collect_rows(skewed_df.groupBy("key").count())) == (
        600_000,
        [(-1, 300_000)],
    )
    assert split_skewed_keys(unskewed_df, ["key"])[1] is None


def test_subsecond_burst_is_split_into_slices(spark):
    df = spark.range(600_000).selectExpr(
        "'busy' AS key", "if(id % 2 = 0, id / 7, 500 + id / 600000) AS time"
    )
    slices_df = (
        with_slices(df, ["key"], "time")
        .groupBy(SLICE)
        .agg(F.count("*"), F.min("time"), F.max("time"))
    )
    _, sizes, starts, ends = zip(*sorted(collect_rows(slices_df)))
    assert max(sizes) <= 2 * SLICE_ROWS.default
    assert all(end < start for end, start in zip(ends, starts[1:]))


def test_rows_with_same_timestamp_are_split_by_tiebreaker(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(8000).selectExpr("'busy' AS key", "0D AS time", "id")
    sliced_df = with_sorted_slices(df, "key", "time", "id")
    assert (
        max(size for _, size in collect_rows(sliced_df.groupBy(SLICE).count())) < 2000
    )
    counts_df = sequences.with_running_aggregates(
        sliced_df, ["key"], "time", {"n": (F.sum, F.lit(1))}, ties=["id"]
    )
    assert counts_df.where("n = id + 1").count() == 8000
