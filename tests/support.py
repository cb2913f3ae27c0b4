"""Helpers for building small test tables and comparing results."""

import datetime
import json
import math
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import READING_COLUMNS, TABLE_SCHEMAS
from roadpulse.sources.brokers import READINGS_TOPIC

# Friday, 2025-03-07 00:00 UTC.
FRIDAY_EPOCH_S = 1741305600

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path, schema: str, rows) -> None:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields))), path
    )


def write_tables(data_dir, **tables) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(Path(data_dir) / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_utc_datetime(epoch_s: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(epoch_s, datetime.UTC)


def make_reading_json(*reading) -> bytes:
    return json.dumps(dict(zip(READING_COLUMNS, reading))).encode()


def message(
    offset: int,
    value: bytes | None,
    at: float = FRIDAY_EPOCH_S,
    partition: int = 0,
    topic: str = READINGS_TOPIC,
):
    return offset, topic, partition, value, to_utc_datetime(at)


def make_response_xml(speed, travel_time) -> str:
    return f"<Flow><row><prcs_spd>{speed}</prcs_spd><prcs_trv_time>{travel_time}</prcs_trv_time></row></Flow>"


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of plain tuples."""
    if isinstance(result, DataFrame):
        result = result.collect()
    return list(
        map(_plain, result.to_pylist() if isinstance(result, pa.Table) else result)
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 3, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value) if value == value else (2, 0)


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        # Compare epoch seconds exactly; a relative tolerance would hide differences of a second or more.
        tolerance = 0 if abs(one - FRIDAY_EPOCH_S) < 30 * 86400 else 1e-9
        return math.isclose(one, other, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Doubles use a tolerance to allow for summation order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""
    return stage_figures(spark, "inputRecords")


@contextmanager
def stage_figures(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the value of `metric` for each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    metric_values += [
        getattr(status_store.lastStageAttempt(stage), metric)()
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
