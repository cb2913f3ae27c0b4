"""Keyed Parquet tables for jobs that can be interrupted and rerun at any point.

Committed files are never deleted. All table types assume a single writer and a file system with atomic renames.
"""

import datetime
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from roadpulse.functions.clock import (
    HOUR,
    epoch_seconds,
    partition_date,
    filing_day_of,
    period_index,
)
from roadpulse.operators.ranking import last_per_key
from roadpulse.operators.spans import find_covering_spans, within
from roadpulse.scratch import materialize
from roadpulse.sources.appends import (
    DayFolder,
    commit_append,
    commit_compaction,
    day_folders,
    get_latest_day,
)
from roadpulse.sources.datasets import stream_files
from roadpulse.sources.files import (
    child_names,
    make_folder,
    glob_paths,
    move,
    staging_folder,
)

# Number of salt buckets per hour of data. Adaptive execution coalesces small partitions and splits large ones.
_WRITERS_PER_HOUR = 16


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = list(key)
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self._fields
            )
        )

    def _no_rows(self) -> DataFrame:
        return self._conform(
            self.spark.range(1).selectExpr(*(f"NULL `{name}`" for name in self.columns))
        ).limit(0)

    def _add_folder(self, df: DataFrame, name: str) -> None:
        with staging_folder(self.spark, self.path) as staging_path:
            df.write.parquet(staging_path)
            move(self.spark, staging_path, f"{self.path}/{name}")


class AppendTable(_Table):
    """An append-only table stored as a folder of Parquet files."""

    def create(self) -> None:
        make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.read_folders(glob_paths(self.spark, self.path))

    def insert_absent(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table. Keys in `df` must be unique."""
        self.append(df.join(self.read(), self.key, "left_anti"))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self._add_folder(
            self._conform(df).hint("rebalance"), f"load={uuid.uuid4().hex}"
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


class DailyTable(AppendTable):
    """An append-only table partitioned by the UTC day of its `time` column. Appends are atomic.

    Rows with the same key must have the same time, so a key lookup reads only one partition. With `split_by`,
    each value of that column gets its own subtable under `path`. Each file is sorted by `order` to speed up
    filters on columns other than `time`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str,
        split_by: str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, key)
        self.time = time
        self.split_by = split_by
        self.order = order

    def is_empty(self) -> bool:
        return not child_names(self.spark, self.path)

    def day_folders(self, since: datetime.date = datetime.date.min) -> list[DayFolder]:
        """List the data folders for days on or after `since`, oldest first."""
        table_paths = (f"{self.path}{suffix}" for suffix in self._parts(self.path))
        return sorted(
            folder
            for table_path in table_paths
            for folder in day_folders(self.spark, table_path, since)
        )

    def folders_by_day(
        self, since: datetime.date = datetime.date.min
    ) -> dict[datetime.date, list[DayFolder]]:
        return {
            day: list(folders)
            for day, folders in groupby(
                self.day_folders(since), key=lambda folder: folder.day
            )
        }

    def read_days(self, folders: Iterable[DayFolder]) -> DataFrame:
        return self.read_folders([folder.path for folder in folders])

    def read(self) -> DataFrame:
        return self.read_days(self.day_folders())

    def read_parts(self, values: Iterable[str]) -> DataFrame:
        """List and read only the subtables for the given `split_by` values, which must not need path escaping."""
        table_paths = (f"{self.path}/table={value}" for value in values)
        return self.read_days(
            folder
            for table_path in table_paths
            for folder in day_folders(self.spark, table_path)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of existing and newly appended rows."""
        self.create()
        return stream_files(self.spark, self.path, self.schema)

    def since(self, start_s: float) -> DataFrame:
        """Read rows at or after `start_s` (epoch seconds) without listing files in earlier partitions."""
        return self.read_days(self.day_folders(filing_day_of(start_s))).where(
            self._seconds() >= start_s
        )

    def widening_tails(self) -> Iterator[DataFrame]:
        """Yield the latest 2, 8, 32 and 128 days, then the full table, skipping lookbacks that add no data."""
        latest_ordinal = (
            get_latest_day(self.spark, self.path) or datetime.date.min
        ).toordinal()
        previous_folders = None
        for lookback_days in (2, 8, 32, 128, latest_ordinal):
            folders = self.day_folders(
                datetime.date.fromordinal(max(latest_ordinal - lookback_days, 0) + 1)
            )
            if folders != previous_folders:
                yield self.read_days(previous_folders := folders)

    def around(self, df: DataFrame, margin_s: float = 0) -> DataFrame:
        """Read the time ranges covering all stored rows within `margin_s` seconds of any row in `df`.

        Other partitions are neither listed nor read, so the cost scales with `df` rather than the table's history.
        """
        spans = (
            []
            if self.is_empty()
            else find_covering_spans(df, self._seconds(), margin_s)
        )
        if not spans:
            return self._no_rows()
        day_ranges = [tuple(map(filing_day_of, span)) for span in spans]
        folders = self.day_folders(since=day_ranges[0][0])
        selected = (
            folder
            for folder in folders
            if any(first <= folder.day <= last for first, last in day_ranges)
        )
        return self.read_days(selected).where(within(self._seconds(), spans))

    def matching(self, df: DataFrame, or_more: bool = False) -> DataFrame:
        """Return the stored rows whose key appears in `df`.

        Rows newer than all stored rows need no lookup. In a stream, that leaves only late and duplicate rows,
        usually few enough for Spark to join without shuffling the table.

        Callers that join on the key afterwards can set `or_more` to accept a superset. If `df` may match most stored
        rows in its time range, as in a replay, they are returned unfiltered to avoid running the same large join twice.
        """
        if self.is_empty():
            return self._no_rows()
        stored_df = self.around(df)
        max_time, n_stored = stored_df.agg(F.max(self._seconds()), F.count("*")).first()
        if not n_stored:
            return self._no_rows()
        keys_df = df.where(self._seconds() <= max_time).select(self.key)
        if or_more and keys_df.count() > n_stored / 2:
            return stored_df
        return stored_df.join(materialize(keys_df.distinct()), self.key, "left_semi")

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not currently stored. Keys in `df` must be unique. The lookup runs only once."""
        return df if self.is_empty() else materialize(self._without_stored(df))

    def insert_absent(self, df: DataFrame) -> None:
        """Append rows with new keys. Idempotent: a retry after an interruption adds only the missing rows."""
        self.append(
            df
            if self.is_empty()
            else self._without_stored(materialize(self._conform(df)))
        )

    def append(self, df: DataFrame) -> list[datetime.date]:
        """Append without checking keys and return the days written. Rows are clustered by hour for data skipping."""
        partition_cols = {"table": F.col(self.split_by)} if self.split_by else {}
        partition_cols["day"] = partition_date(self._seconds())
        salt = F.pmod(F.xxhash64(*self.key), _WRITERS_PER_HOUR)
        output_df = (
            self._conform(df)
            .withColumn(
                "_share",
                F.hash(
                    *partition_cols.values(), period_index(self._seconds(), HOUR), salt
                ),
            )
            .hint("rebalance", "_share")
            .drop("_share")
            .withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, *self.order)
        )
        with staging_folder(self.spark, self.path) as staging_path:
            output_df.write.partitionBy(*partition_cols).parquet(staging_path)
            suffixes = self._parts(staging_path)
            return [
                day
                for suffix in suffixes
                for day in commit_append(
                    self.spark, f"{staging_path}{suffix}", f"{self.path}{suffix}"
                )
            ]

    def _without_stored(self, df: DataFrame) -> DataFrame:
        return df.join(self.matching(df, or_more=True), self.key, "left_anti")

    def _seconds(self) -> Column:
        is_timestamp = isinstance(self._fields[self.time].dataType, TimestampType)
        return (
            epoch_seconds(self.time)
            if is_timestamp
            else F.col(self.time).cast("double")
        )

    def _parts(self, folder: str) -> list[str]:
        return (
            [f"/{name}" for name in child_names(self.spark, folder)]
            if self.split_by
            else [""]
        )


class IncrementalAggregateTable:
    """Incrementally updated per-period aggregates whose history is too large to rewrite.

    An update appends a new version of each affected aggregate. Readers take the version with the highest `count`
    per key, so updates are idempotent. A day partition with too many updates is compacted to just those versions.
    """

    MAX_UPDATES_PER_DAY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str,
        count: str,
    ):
        self._states = DailyTable(spark, path, schema, [*key, count], time)
        self._key = key
        self._count = count

    def update(self, aggregates_df: DataFrame) -> None:
        table = self._states
        days = table.append(aggregates_df)
        for day, folders in table.folders_by_day(
            since=min(days, default=datetime.date.max)
        ).items():
            if len(folders) > self.MAX_UPDATES_PER_DAY:
                with staging_folder(table.spark, table.path) as staging_path:
                    last_per_key(
                        table.read_days(folders), self._key, self._count
                    ).write.parquet(f"{staging_path}/day={day}")
                    commit_compaction(table.spark, staging_path, folders)

    def read(self, since: float | None = None) -> DataFrame:
        """Read the current aggregates, optionally limited to periods starting at or after `since`."""
        versions_df = (
            self._states.read() if since is None else self._states.since(since)
        )
        return last_per_key(versions_df, self._key, self._count)


class VersionedTable(_Table):
    """A mutable, merge-on-read table. Each write atomically adds one numbered version folder.

    A version is either a full snapshot or a delta of changed rows. Readers merge the latest snapshot with later
    deltas; once there are too many deltas, the next write compacts them into a new snapshot. Older versions are
    never read and can be deleted by the storage owner.
    """

    MAX_CHANGE_FOLDERS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        """Each file is sorted by `order` to enable data skipping for filters on those columns."""
        super().__init__(spark, path, schema, key)
        self.order = order

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        versions = self._live_versions()
        if not versions:
            return self._no_rows()
        snapshot_path, *delta_paths = (f"{self.path}/{version}" for version in versions)
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        changes_df = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version bigint"
        ).parquet(*delta_paths)
        return self._apply(snapshot_df, last_per_key(changes_df, self.key, "_version"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. If the write fails, readers still see the previous version."""
        self._write(self._conform(df), self._next_version(), "full")

    def upsert(self, df: DataFrame, deletes_df: DataFrame | None = None) -> None:
        """Atomically upsert `df` and delete the keys in `deletes_df`. Keys must be unique across both inputs."""
        versions = self._live_versions()
        if not versions:
            self.replace(df)
            return
        changes_df = self._conform(df).withColumn("_deleted", F.lit(False))
        if deletes_df is not None:
            changes_df = changes_df.union(
                self._conform(deletes_df).withColumn("_deleted", F.lit(True))
            )
        if len(versions) > self.MAX_CHANGE_FOLDERS:
            self.replace(self._apply(self.read(), changes_df))
        else:
            version = self._next_version()
            self._write(
                changes_df.withColumn("_version", F.lit(version).cast("bigint")),
                version,
                "changes",
            )

    def upsert_newer(
        self, df: DataFrame, sequence_col: str, first_by: str | None = None
    ) -> None:
        """Upsert rows that are new or have a higher `sequence_col` than stored. The lower `first_by` breaks ties."""
        stored_df = self.read().select(*self.key, F.struct("*").alias("_stored"))
        should_upsert = F.col("_stored").isNull() | (
            F.col(sequence_col) > F.col("_stored")[sequence_col]
        )
        if first_by:
            should_upsert |= (F.col(sequence_col) == F.col("_stored")[sequence_col]) & (
                F.col(first_by) < F.col("_stored")[first_by]
            )
        self.upsert(df.join(stored_df, self.key, "left").where(should_upsert))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the differences."""
        self.upsert(
            self._conform(new_df).subtract(self._conform(old_df)),
            old_df.join(new_df, self.key, "left_anti"),
        )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            self.columns
        )
        return unchanged_df.union(
            changes_df.where(~F.col("_deleted")).select(self.columns)
        )

    def _live_versions(self) -> list[str]:
        versions = child_names(self.spark, self.path)
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.endswith("-full")
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def _next_version(self) -> int:
        versions = self._live_versions()
        return int(versions[-1].split("-")[0]) + 1 if versions else 1

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        self._add_folder(
            df.sortWithinPartitions(*self.order) if self.order else df,
            f"{version:012d}-{kind}",
        )
