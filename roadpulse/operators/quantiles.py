"""Exact medians and percentiles per group, for groups of any size.

Spark's exact percentile holds a group's distinct values in one task's memory, so it is only used for groups that
pass a size check. For larger groups, values are counted, ranked slice by slice across tasks, and selected by rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.operators.sequences import with_running_aggregates
from roadpulse.operators.skew import find_skewed_groups, split_skewed_keys
from roadpulse.scratch import materialize
from roadpulse.settings import GROUP_VALUES


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str, *aggs: Column
) -> DataFrame:
    """Return each group's `n_rows`, the additional `aggs`, and the exact median of `value_col` as `alias`.

    Groups of even size use the mean of the two middle values. Keys and values must be non-null, and values
    must be non-negative.
    """
    low, high = (_min_where(value_col, f"_rank * 2 {op} n_rows") for op in (">=", ">"))
    return _aggregate_by_group_size(
        df,
        keys,
        value_col,
        aggs,
        {alias: F.median(value_col)},
        {alias: low / 2 + high / 2},
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggs: Column,
) -> DataFrame:
    """Like `exact_median`, but return one discrete percentile column for each name in `percentiles`.

    Each holds the smallest value with at least the given percentage of the group's rows at or below it.
    """
    value_type = df.schema[value_col].dataType
    in_memory_aggs = {
        name: F.expr(
            f"percentile_disc({pct / 100}) WITHIN GROUP (ORDER BY `{value_col}`)"
        ).cast(value_type)
        for name, pct in percentiles.items()
    }
    rank_aggs = {
        name: _min_where(value_col, f"_rank * 100 >= n_rows * {pct}")
        for name, pct in percentiles.items()
    }
    return _aggregate_by_group_size(
        df, keys, value_col, aggs, in_memory_aggs, rank_aggs
    )


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's `n_rows`, `median` and median absolute deviation (`spread`) to each row."""
    deviation = F.abs(F.col(value_col) - F.col("median"))
    small_df, large_df = split_skewed_keys(df, keys, GROUP_VALUES)
    window = Window.partitionBy(*keys)
    small_df = small_df.withColumns(
        {
            "n_rows": F.count("*").over(window),
            "median": F.median(value_col).over(window),
        }
    )
    small_df = small_df.withColumn("spread", F.median(deviation).over(window))
    if large_df is None:
        return small_df

    large_df = materialize(large_df)
    large_df = join_lookup(
        large_df, materialize(exact_median(large_df, keys, value_col, "median")), keys
    )
    deviations = large_df.drop("n_rows").withColumn("_deviation", deviation)
    mad_df = exact_median(deviations, keys, "_deviation", "spread").drop("n_rows")
    return small_df.unionByName(join_lookup(large_df, materialize(mad_df), keys))


def _min_where(value_col: str, condition: str) -> Column:
    return F.min(F.when(F.expr(condition), F.col(value_col)))


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _aggregate_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggs: Sequence[Column],
    in_memory_aggs: Mapping[str, Column],
    rank_aggs: Mapping[str, Column],
) -> DataFrame:
    base_aggs = [F.count("*").alias("n_rows"), *aggs]
    limit = GROUP_VALUES.of(df)
    if find_skewed_groups(df, F.xxhash64(*keys), limit) is None:
        return df.groupBy(*keys).agg(*base_aggs, *_alias_columns(in_memory_aggs))

    large = materialize(
        df.groupBy(*keys).agg(*base_aggs).where(F.col("n_rows") > limit)
    )
    small = (
        join_lookup(df, large.select(*keys), keys, "left_anti")
        .groupBy(*keys)
        .agg(*base_aggs, *_alias_columns(in_memory_aggs))
    )
    counts = materialize(
        join_lookup(df, large.select(*keys, "n_rows"), keys)
        .groupBy(*keys, "n_rows", value_col)
        .count()
    )
    # Slice on a log scale to keep the number of slices small regardless of the value range.
    scaled = counts.withColumn("_scale", F.log1p(value_col))
    ranked = with_running_aggregates(
        scaled,
        keys,
        "_scale",
        {"_rank": (F.sum, F.col("count"))},
        ties=[value_col],
        period=1,
    )
    return small.unionByName(
        large.join(ranked.groupBy(*keys).agg(*_alias_columns(rank_aggs)), list(keys))
    )
