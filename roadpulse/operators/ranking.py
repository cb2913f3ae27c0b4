"""Deduplication, top-N and row numbering without sorting an entire key or table in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadpulse.scratch import materialize

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_BITS = 33
_TOP_SALTS = 256


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    # Aggregating numeric columns individually lets Spark use a hash aggregate. Other types need a sort aggregate,
    # where aggregating a single struct is cheaper.
    if all(
        isinstance(field.dataType, NumericType)
        for field in df.select(order_by, *value_cols).schema
    ):
        return grouped.agg(
            *(agg_fn(name, order_by).alias(name) for name in value_cols)
        ).select(df.columns)
    return (
        grouped.agg(agg_fn(F.struct(*value_cols), order_by).alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the minimum `order_by` for each key. Tied rows within a key must be exact duplicates."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum `order_by` for each key. Tied rows within a key must be exact duplicates."""
    return _one_per_key(df, keys, order_by, F.max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows for each key, with a 1-based `position`.

    Spark's window group limit keeps only `count` rows per key in each map task, before the shuffle. If `count`
    exceeds the threshold for that optimisation, a salted pass pre-filters the rows instead.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).where(
            F.col("position") <= count
        )

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, F.pmod(F.xxhash64(*df.columns), _TOP_SALTS))
    return limit_per_group(df, *keys)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], alias: str
) -> DataFrame:
    """Add a global 1-based row number by `order_by`, using a distributed sort and per-partition offsets."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    # One row per partition regardless of input size, so an unpartitioned window and a broadcast are safe.
    sizes = indexed.groupBy("_part").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last")
    )
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_last")).alias("_shift"),
    )
    return indexed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(alias)
    )
