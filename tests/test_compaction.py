import math

import pyarrow.parquet as pq
import pytest

from roadpulse.cli import main
from roadpulse.functions.clock import utc_day
from roadpulse.plans.compaction import CompactionFailed, compact_readings
from roadpulse.schemas import READING_SCHEMA
from roadpulse.sources import appends
from roadpulse.sources.datasets import load
from roadpulse.sources.store import Store
from tests.support import FRIDAY_EPOCH_S, assert_same_rows, collect_rows

SPEEDS = [None, math.nan, math.inf, -0.0, 5.0]
APPEND_BATCHES = [
    [("a", speed, n, FRIDAY_EPOCH_S + day * 86400.0 + n) for day in range(3)]
    for n, speed in enumerate(SPEEDS)
]
READINGS = [reading for batch in APPEND_BATCHES for reading in batch]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path)
    for batch in APPEND_BATCHES:
        store.traffic.append(spark.createDataFrame(batch, READING_SCHEMA))
    return store


def _collect_file_counts(report_df) -> list[tuple]:
    return collect_rows(
        report_df.orderBy("day").select(
            "finished", "n_readings", "files_before", "files_after"
        )
    )


def test_compacts_completed_days_idempotently_and_allows_late_appends(
    spark, store, tmp_path
):
    assert _collect_file_counts(compact_readings(store.traffic)) == [
        (True, 5, 5, 1),
        (True, 5, 5, 1),
        (False, 5, 5, 5),
    ]
    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    assert main(["compact", store.path], spark) == 0
    assert set(tmp_path.rglob("*.parquet")) == files_before_rerun

    late_reading = ("late", 1.0, 1, FRIDAY_EPOCH_S + 0.5)
    store.traffic.insert_absent(
        spark.createDataFrame([late_reading, *READINGS], READING_SCHEMA)
    )
    assert_same_rows(load(spark, store.path, "traffic_data"), [late_reading, *READINGS])
    assert spark.read.parquet(store.traffic.path).count() == len(READINGS) + 1


def test_compacts_plain_day_partitions(spark, tmp_path):
    table = Store(spark, tmp_path).traffic
    readings_df = spark.createDataFrame(READINGS, READING_SCHEMA).withColumn(
        "day", utc_day()
    )
    readings_df.write.option("maxRecordsPerFile", 1).partitionBy("day").parquet(
        table.path
    )
    assert [row[-1] for row in _collect_file_counts(compact_readings(table))] == [
        1,
        1,
        5,
    ]
    assert_same_rows(load(spark, tmp_path, "traffic_data"), READINGS)


def test_lower_rows_per_file_splits_compacted_partition(store):
    for limit in (100, 2):
        compact_readings(store.traffic, rows_per_file=limit)
    first_day_files = [
        path for path in store.traffic.read().inputFiles() if "day=2025-03-07" in path
    ]
    row_counts = [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in first_day_files
    ]
    assert sum(row_counts) == 5 and max(row_counts) <= 2 and len(row_counts) <= 6


@pytest.mark.parametrize("renames_before_stop", [0, 1, 4])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, store, monkeypatch, renames_before_stop
):
    successful_moves = iter([appends.move] * renames_before_stop)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            appends,
            "move",
            lambda *args: next(successful_moves, lambda *_: 1 / 0)(*args),
        )
        compact_readings(store.traffic)
    assert_same_rows(store.traffic.readings(), READINGS)
    assert_same_rows(load(spark, store.path, "traffic_data"), READINGS)
    assert [
        row[-1] for row in _collect_file_counts(compact_readings(store.traffic))
    ] == [1, 1, 5]
    assert spark.read.parquet(store.traffic.path).count() == len(READINGS)


def test_failed_validation_preserves_original_files(store, monkeypatch):
    original_read = store.traffic.read_folders
    original_files = sorted(store.traffic.read().inputFiles())

    def read_with_corrupt_staging(paths):
        return (
            original_read(paths).fillna(0.0)
            if "_staging" in paths[0]
            else original_read(paths)
        )

    monkeypatch.setattr(store.traffic, "read_folders", read_with_corrupt_staging)
    with pytest.raises(CompactionFailed):
        compact_readings(store.traffic)
    assert sorted(store.traffic.read().inputFiles()) == original_files
