import pytest
from pyspark.sql import functions as F

from roadpulse.operators.spans import MAX_SPANS, find_covering_spans
from roadpulse.sources import appends
from roadpulse.sources.tables import (
    DailyTable,
    IncrementalAggregateTable,
    VersionedTable,
)
from tests.support import FRIDAY_EPOCH_S, assert_same_rows, get_physical_plan

DAY = 86400
TIMESTAMPED_SCHEMA = "id string, time double, value int"
KEYED_SCHEMA = "id string, value int"


@pytest.fixture
def daily(spark, tmp_path):
    table = DailyTable(
        spark, tmp_path / "daily", TIMESTAMPED_SCHEMA, ["id", "time"], "time"
    )
    table.append(
        spark.createDataFrame(
            [("a", float(FRIDAY_EPOCH_S + day * DAY), day) for day in range(4)],
            TIMESTAMPED_SCHEMA,
        )
    )
    return table


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "versioned", KEYED_SCHEMA, ["id"])
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], KEYED_SCHEMA))
    return table


def _inject_failure(df):
    return df.withColumn(
        "value", F.raise_error(F.concat(F.lit("made to fail at "), "id")).cast("int")
    )


def test_insert_absent_preserves_existing_rows_and_is_idempotent(spark, daily):
    existing_rows = daily.read().collect()
    new_rows = [("a ", float(FRIDAY_EPOCH_S), 7), ("a", 1e300, 8), ("a", -1e300, 9)]
    for _ in range(2):
        daily.insert_absent(
            spark.createDataFrame(
                [("a", float(FRIDAY_EPOCH_S), 6), *new_rows], TIMESTAMPED_SCHEMA
            )
        )
    assert_same_rows(daily.read(), existing_rows + new_rows)


def test_lookups_prune_day_partitions(spark, daily):
    saturday_df = spark.createDataFrame(
        [("a", float(FRIDAY_EPOCH_S + DAY), 0)], TIMESTAMPED_SCHEMA
    )
    for margin, expected_partitions in (
        (0, {"day=2025-03-08"}),
        (1, {"day=2025-03-07", "day=2025-03-08"}),
    ):
        assert {
            path.split("/")[-2]
            for path in daily.around(saturday_df, margin).inputFiles()
        } == expected_partitions
    assert_same_rows(
        daily.since(FRIDAY_EPOCH_S + 2 * DAY).select("value"), [(2,), (3,)]
    )


def test_replay_lookup_skips_redundant_join(spark, daily):
    replay_df = spark.createDataFrame(
        [(str(n), float(FRIDAY_EPOCH_S), n) for n in range(9)], TIMESTAMPED_SCHEMA
    )
    daily.append(replay_df)
    assert_same_rows(daily.matching(replay_df), replay_df)
    assert_same_rows(
        daily.matching(replay_df.where("value = 0"), or_more=True),
        [("0", FRIDAY_EPOCH_S, 0)],
    )

    stored_df = daily.matching(replay_df, or_more=True)
    assert "Join" not in get_physical_plan(stored_df)
    assert_same_rows(stored_df, [*replay_df.collect(), ("a", FRIDAY_EPOCH_S, 0)])


def test_new_batch_does_not_list_append_directories_for_earlier_days(
    spark, daily, monkeypatch
):
    listed_paths = []
    child_names = appends.child_names
    monkeypatch.setattr(
        appends,
        "child_names",
        lambda *args: listed_paths.append(args[1]) or child_names(*args),
    )
    daily.insert_absent(
        spark.createDataFrame(
            [("a", FRIDAY_EPOCH_S + 9.0 * DAY, 0)], TIMESTAMPED_SCHEMA
        )
    )
    assert listed_paths and not any("until=" in path for path in listed_paths)


def test_failed_append_leaves_no_partial_files(spark, daily, tmp_path):
    files_before = sorted(tmp_path.rglob("*.parquet"))
    with pytest.raises(Exception, match="made to fail"):
        daily.append(_inject_failure(daily.read()))
    assert sorted(tmp_path.rglob("*.parquet")) == files_before


@pytest.mark.parametrize("crash_after_rename", [False, True])
def test_multi_partition_append_commits_with_one_atomic_rename(
    spark, daily, monkeypatch, crash_after_rename
):
    original_move = appends.move

    def crashing_move(*args):
        if crash_after_rename:
            original_move(*args)
        raise RuntimeError("crash made up for the test")

    monkeypatch.setattr(appends, "move", crashing_move)
    with pytest.raises(RuntimeError, match="made up"):
        daily.append(
            spark.range(200).selectExpr(
                "'b' AS id", f"{FRIDAY_EPOCH_S} + id * 3600D AS time", "0 AS value"
            )
        )
    assert daily.read().count() == 4 + 200 * crash_after_rename


def test_outlier_timestamp_adds_one_narrow_lookup_span(spark):
    times_df = spark.createDataFrame(
        [(time,) for time in (-1e300, 5.0, 9e4, 9e4 + 3000, 1e19, None)], "t double"
    )
    assert find_covering_spans(times_df, F.col("t"), 1) == [
        (-1e300, -1e300),
        (4, 6),
        (9e4 - 1, 9e4 + 3001),
        (1e19, 1e19),
    ]
    spans = find_covering_spans(spark.range(30_000), F.col("id") ** 2)
    assert len(spans) <= MAX_SPANS
    assert all(
        any(start <= n * n <= end for start, end in spans) for n in range(30_000)
    )


def test_reads_ignore_orphaned_staging_files(spark, daily):
    daily.read().write.parquet(f"{daily.path}/_staging-killed/day=2025-03-07")
    daily.append(
        spark.createDataFrame([("b", float(FRIDAY_EPOCH_S), 0)], TIMESTAMPED_SCHEMA)
    )
    assert daily.read().count() == spark.read.parquet(daily.path).count() == 5


def test_aggregate_table_returns_highest_count_regardless_of_update_order(
    spark, tmp_path
):
    table = IncrementalAggregateTable(
        spark, tmp_path, TIMESTAMPED_SCHEMA, ["id", "time"], time="time", count="value"
    )
    friday = float(FRIDAY_EPOCH_S)
    saturday = float(FRIDAY_EPOCH_S + DAY)
    for update in (
        [("a", friday, 1)],
        [("a", friday, 3), ("a", saturday, 2)],
        [("a", friday, 1)],
    ):
        table.update(spark.createDataFrame(update, TIMESTAMPED_SCHEMA))
    assert_same_rows(table.read(), [("a", friday, 3), ("a", saturday, 2)])
    assert_same_rows(table.read(since=saturday), [("a", saturday, 2)])


def test_aggregate_table_compacts_superseded_updates(spark, tmp_path):
    table = IncrementalAggregateTable(
        spark, tmp_path, TIMESTAMPED_SCHEMA, ["id", "time"], time="time", count="value"
    )
    table.MAX_UPDATES_PER_DAY = 2
    for count in range(5):
        table.update(
            spark.createDataFrame(
                [("a", float(FRIDAY_EPOCH_S), count)], TIMESTAMPED_SCHEMA
            )
        )
        assert_same_rows(table.read(), [("a", FRIDAY_EPOCH_S, count)])
        assert len(table.read().inputFiles()) <= 2


def test_compaction_preserves_upserts_and_deletes(spark, versioned, tmp_path):
    versioned.MAX_CHANGE_FOLDERS = 2
    expected = {"a": 1, "b": 2}
    for upsert_key, delete_key in [
        ("c", "a"),
        ("a", "b"),
        ("b", "c"),
        ("a", "x"),
        ("d", "a"),
    ]:
        expected[upsert_key] = None if expected.get(upsert_key) else len(expected)
        expected.pop(delete_key, None)
        versioned.upsert(
            spark.createDataFrame([(upsert_key, expected[upsert_key])], KEYED_SCHEMA),
            spark.createDataFrame([(delete_key, 0)], KEYED_SCHEMA),
        )
        assert_same_rows(versioned.read(), expected.items())
    assert len(list(tmp_path.glob("versioned/*-full"))) == 2


def test_only_newer_rows_replace_existing_rows(spark, versioned):
    versioned.upsert_newer(
        spark.createDataFrame([("a", 5), ("b", 0), ("c", 0)], KEYED_SCHEMA), "value"
    )
    assert_same_rows(versioned.read(), [("a", 5), ("b", 2), ("c", 0)])


def test_failed_replace_preserves_previous_version(spark, versioned):
    with pytest.raises(Exception, match="made to fail"):
        versioned.replace(_inject_failure(versioned.read()))
    assert_same_rows(versioned.read(), [("a", 1), ("b", 2)])
    versioned.replace(spark.createDataFrame([("c", 3)], KEYED_SCHEMA))
    assert_same_rows(versioned.read(), [("c", 3)])
