"""Read input tables from `<data_dir>/<name>.parquet` using their declared schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.clock import filing_day_of
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.appends import day_folders, get_latest_day

# Prevents a small batch on a large cluster from producing thousands of tasks and files.
_MAX_TASKS_PER_SPLIT = 16


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, since: float = -math.inf
) -> DataFrame:
    """Load a table stored as a single file, a directory of files, or day partitions in the store's layout.

    Day partitions before the `since` timestamp are pruned, but the latest day is always read.
    """
    path = table_path(data_dir, name)
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    latest_day = get_latest_day(spark, path)
    if latest_day is None:
        return reader.parquet(path).drop("load", "day")
    return reader.parquet(
        *(
            folder.path
            for folder in day_folders(
                spark, path, min(filing_day_of(since), latest_day)
            )
        )
    )


def get_latest_reading_time(spark: SparkSession, data_dir: str) -> float:
    """Return the dataset's current time: its maximum timestamp, or 0 if empty. Scans only a store's latest day."""
    return (
        load(spark, data_dir, "traffic_data", since=math.inf)
        .selectExpr("max(timestamp)")
        .first()[0]
        or 0.0
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files under `path`, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def ensure_parallelism(df: DataFrame, *unique_key_cols: str) -> DataFrame:
    """Repartition a scan with fewer splits than cores before expensive parsing. Larger scans are returned unchanged.

    Pass `unique_key_cols`, which together identify a row, to avoid the sort that round-robin partitioning requires.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits == 0 or splits >= cores:
        return df
    return df.repartition(min(cores, _MAX_TASKS_PER_SPLIT * splits), *unique_key_cols)
