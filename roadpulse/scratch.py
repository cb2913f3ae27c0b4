"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.files import get_file_system

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    path = f"{_shared_folder(spark).rstrip('/')}/roadpulse-{label}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, gives the planner accurate size statistics and allows column pruning. Set `split_by`
    to a low-cardinality column to partition the table by it and enable partition pruning.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "step"), split_by)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "step")
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


def _write_and_reload(
    rows: DataFrame, path: str, split_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            _remove(spark, path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job. Each checkpoint is deleted once the next is fully written."""

    def __init__(self):
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_path, self._path = self._path, scratch_path(rows.sparkSession, "state")
        state = _write_and_reload(rows, self._path)
        if previous_path:
            _remove(rows.sparkSession, previous_path)
        return state


def _remove(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = get_file_system(spark, own_path)
    fs.delete(hadoop_path, True)
