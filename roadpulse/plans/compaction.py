"""Compact the small files that frequent appends leave in the store's completed day partitions.

Each partition is rewritten to a hidden staging folder, validated, and committed with a single rename. The replaced
folders are then moved to the table's `_retired` folder, where they remain until the storage owner deletes them.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import partition_date
from roadpulse.sources.appends import (
    DayFolder,
    commit_compaction,
    archive_replaced_folders,
)
from roadpulse.sources.files import staging_folder
from roadpulse.sources.store import ReadingTable

ROWS_PER_FILE = 1_000_000


class CompactionFailed(RuntimeError):
    """Raised when a rewritten partition fails checksum validation. The original partition remains active."""


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, independent of row order and file layout."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first())


def _compact_day(
    table: ReadingTable, folders: list[DayFolder], rows_per_file: int
) -> None:
    source_df = table.read_days(folders)
    n_rows, max_file_rows = (
        source_df.groupBy("_metadata.file_path")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    min_files = math.ceil((n_rows or 0) / rows_per_file)
    if not min_files or (
        max_file_rows <= rows_per_file and len(source_df.inputFiles()) <= 2 * min_files
    ):
        return
    day = folders[-1].day
    with staging_folder(table.spark, table.path) as staging_dir:
        # An oversized range partition rolls over into an extra file, so the total stays below 2 * min_files.
        compacted_df = source_df.repartitionByRange(
            min_files, *table.key
        ).sortWithinPartitions(*table.order)
        compacted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir}/day={day}"
        )
        if _compute_checksum(
            table.read_folders([f"{staging_dir}/day={day}"])
        ) != _compute_checksum(source_df):
            raise CompactionFailed(
                f"the rewritten {day} of {table.path} differs from the original"
            )
        commit_compaction(table.spark, staging_dir, folders)


def _count_files_by_day(table: ReadingTable) -> dict:
    return {
        day: len(table.read_days(folders).inputFiles())
        for day, folders in table.folders_by_day().items()
    }


def compact_readings(
    table: ReadingTable, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact all day partitions except the latest, and return daily totals with file counts before and after.

    A compacted partition has at most `rows_per_file` rows per file and at most twice the minimum number of files.
    Partitions that already meet both limits are skipped. Rerunning after an interruption completes the job.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    files_before = _count_files_by_day(table)
    for folders in list(table.folders_by_day().values())[:-1]:
        _compact_day(table, folders, rows_per_file)
    archive_replaced_folders(table.spark, table.path)

    files_after = _count_files_by_day(table)
    file_stats = [
        (day, day != max(files_after), files_before.get(day, 0), files_after[day])
        for day in files_after
    ]
    file_stats = table.spark.createDataFrame(
        file_stats,
        "day date, finished boolean, files_before bigint, files_after bigint",
    )
    totals = table.read().groupBy(partition_date("timestamp").alias("day"))
    totals = totals.agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("link_id").alias("n_links"),
        F.sum("travel_time").alias("travel_time_sum"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return totals.join(file_stats, "day").select(
        "day", "finished", *totals.columns[1:], "files_before", "files_after"
    )
