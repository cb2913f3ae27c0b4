"""Detect skewed keys that are too large for a single task, and split them.

Group sizes are estimated from a sample, as in Spark's range partitioning. The estimate only affects partitioning:
every row is processed, and the result does not depend on the estimate.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import DAY, period_index
from roadpulse.functions.numbers import clamp
from roadpulse.scratch import materialize
from roadpulse.settings import SLICE_ROWS, TASK_ROWS, IntSetting

SLICE = "_slice"
SALT = "_salt"

# The table of skewed groups is broadcast, so it is capped at this many of the largest, under 400 bytes each. Any
# remaining group has less than 1 / MAX_SKEWED_GROUPS of the rows and is processed unsplit.
MAX_SKEWED_GROUPS = 100_000
MAX_SALTS = 16_384

# Expected sample size for a group exactly at the size limit, which gives an estimation error of about 7%.
_SAMPLE_ROWS_AT_LIMIT = 200
# Slices and salt buckets target this fraction of the limit, leaving headroom for estimation error.
_FILL_FACTOR = 0.6

# A slice id stores the period in the high bits and the bucket within that period in the low bits.
_MAX_PERIOD = 2**42
_MAX_PARTS = 2**20
# A skewed period is summarized by an equi-depth histogram with 2**5 bins, so that bursts are split finely.
_QUANTILE_BITS = 5


def find_skewed_groups(
    df: DataFrame, group_key: Column, limit: int, *aggs: Column
) -> DataFrame | None:
    """Return each `_group` whose estimated row count `_rows` exceeds `limit`, or None if there are none.

    The small result is collected eagerly, so that every query plan and task retry sees the same groups.
    """
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    estimated_rows = (F.count("*") / fraction).alias("_rows")
    sizes = (
        df.sample(fraction, seed=0)
        .groupBy(group_key.alias("_group"))
        .agg(estimated_rows, *aggs)
    )
    skewed = (
        sizes.where(F.col("_rows") > limit)
        .orderBy(F.desc("_rows"))
        .limit(MAX_SKEWED_GROUPS)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(skewed))
        if skewed.num_rows
        else None
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: IntSetting = SLICE_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of keys within `limit` and the rows of skewed keys (None if there are none)."""
    group_key = F.xxhash64(*keys)
    skewed = find_skewed_groups(df, group_key, limit.of(df))
    if skewed is None:
        return df, None
    is_skewed = group_key == F.col("_group")
    return df.join(skewed, is_skewed, "left_anti"), df.join(
        skewed, is_skewed, "left_semi"
    )


def _with_approx_percent_rank(df: DataFrame, value: Column) -> DataFrame:
    """Add `_share`: the approximate percent rank of `value` within its group, based on the group's `_quantiles`.

    The rank is non-decreasing in `value`, and is 0 for rows without quantiles.
    """
    bin_idx = F.col("_step")
    quantiles = F.col("_quantiles")
    # Binary search for the two quantiles that bracket the value, then interpolate between them.
    df = df.withColumn("_step", F.lit(0))
    for bit in reversed(range(_QUANTILE_BITS)):
        probe_idx = bin_idx + 2**bit
        df = df.withColumn(
            "_step", F.when(quantiles[probe_idx] <= value, probe_idx).otherwise(bin_idx)
        )
    low = quantiles[bin_idx]
    high = quantiles[bin_idx + 1]
    bin_fraction = F.when(
        high > low, clamp((value - low) / (high - low), 0, 1)
    ).otherwise(0)
    return df.withColumn("_share", (bin_idx + bin_fraction) / 2**_QUANTILE_BITS)


def with_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, period: int = DAY
) -> DataFrame:
    """Add `SLICE`, an id that splits each key's rows into contiguous ranges of `order_col`, in ascending order.

    By default a slice is one `period`. A skewed (key, period) group is split further into buckets of roughly equal
    size. The bucket count scales with the row count but is capped at its square root, which also keeps the number of
    slices small. If `df` already has a `SLICE` column, it is returned unchanged.
    """
    if SLICE in df.columns:
        return df
    limit = SLICE_ROWS.of(df)
    period_no = clamp(period_index(order_col, period), -_MAX_PERIOD, _MAX_PERIOD)
    group_key = F.xxhash64(*keys, period_no)
    value = F.col(order_col).cast("double")
    probs = ", ".join(f"{i / 2**_QUANTILE_BITS}D" for i in range(2**_QUANTILE_BITS + 1))
    skewed = find_skewed_groups(
        df,
        group_key,
        limit,
        F.percentile_approx(value, F.expr(f"array({probs})")).alias("_quantiles"),
    )
    if skewed is None:
        return df.withColumn(SLICE, period_no)

    n_buckets = F.expr(
        f"ceil(least(_rows / {limit * _FILL_FACTOR}, sqrt(_rows), {_MAX_PARTS}))"
    )
    bucket = F.least(F.floor(F.col("_share") * n_buckets), n_buckets - 1)
    ranked = _with_approx_percent_rank(
        df.join(skewed, group_key == F.col("_group"), "left"), value
    )
    return ranked.select(*df.columns, (period_no * _MAX_PARTS + bucket).alias(SLICE))


def with_sorted_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a `SLICE` id ordered by all `order_by` columns, keys first.

    Unlike `with_slices`, this can split rows that tie on a single ordering column. The slices are range partitions,
    which costs one extra shuffle.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def scale_partitions(df: DataFrame, n_rows: int, *partition_cols: str) -> DataFrame:
    """Repartition by `partition_cols` if the session's shuffle partitions would average more than `TASK_ROWS` rows."""
    n_partitions = math.ceil(n_rows / TASK_ROWS.of(df))
    if n_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(n_partitions, *partition_cols)


def with_salts(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides of a join, spreading a skewed key's fact rows and replicating its lookup rows per salt.

    The salt is a hash of the entire fact row, so partitioning is deterministic across task retries.
    """
    limit = SLICE_ROWS.of(fact_df)
    group_key = F.xxhash64(*keys)
    skewed = find_skewed_groups(fact_df, group_key, limit)
    if skewed is None:
        return fact_df.withColumn(SALT, F.lit(0)), lookup_df.withColumn(SALT, F.lit(0))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skewed, group_key == F.col("_group"), "left").select(
            *df.columns, salt.alias(SALT)
        )

    n_salts = F.expr(
        f"least(coalesce(ceil(_rows / {limit * _FILL_FACTOR}), 1), {MAX_SALTS})"
    )
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(fact_df.schema[key].dataType) for key in keys}
    )
    return (
        add_salt(fact_df, F.pmod(F.xxhash64(*fact_df.columns), n_salts)),
        add_salt(cast_lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
