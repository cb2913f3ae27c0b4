"""Aggregation of timestamped values over arbitrarily long, overlapping intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.operators.sequences import with_running_aggregates
from roadpulse.scratch import materialize

# Decompose the segment range [_first, _end) into aligned blocks of 2**level segments.
_COVERING_BLOCKS = """
    inline_outer(flatten(transform(
        transform(sequence(0, length(bin(_end))), level -> named_struct(
            'level', level, 'low', shiftright(_first - 1, level) + 1, 'high', shiftright(_end, level) - 1)),
        span -> filter(
            array(named_struct('_level', span.level, '_block', span.low),
                  named_struct('_level', span.level, '_block', span.high)),
            (part, side) -> span.low <= span.high AND part._block % 2 != side))))
"""


def aggregate_over_intervals(
    points: DataFrame, intervals: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `n_points` and `total` to each interval: the count and sum of its key's values in [`start`, `end`).

    `intervals` must have distinct rows. A segment tree avoids a range join, which would pair every point with every
    interval containing it. The interval bounds split each key's timeline into segments, points are pre-aggregated per
    segment and into blocks of 2, 4, 8 ... segments, and each interval sums O(log n) blocks. Sums are never subtracted.
    """
    bounds = intervals.select(
        key, F.explode(F.array("start", "end")).alias("_bound")
    ).distinct()
    events = points.select(key, time_col, value_col).unionByName(
        bounds.withColumn(time_col, F.col("_bound").cast("double")),
        allowMissingColumns=True,
    )
    bound_count = (F.sum, F.col("_bound").isNotNull().cast("bigint"))
    segments = materialize(
        with_running_aggregates(
            events,
            [key],
            time_col,
            {"_segment": bound_count},
            ties=[F.asc_nulls_last("_bound")],
        )
        .where(F.col("_segment") > 0)
        .groupBy(key, "_segment")
        .agg(
            F.max("_bound").alias("_bound"),
            F.count(value_col).alias("n_points"),
            F.sum(value_col).alias("total"),
        )
    )

    agg_exprs = [
        F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_points"),
        F.sum("total").alias("total"),
    ]
    blocks = (
        segments.where(F.col("n_points") > 0)
        .withColumn("_level", F.expr("explode(sequence(0, length(bin(_segment)) - 1))"))
        .groupBy(key, "_level", F.expr("shiftright(_segment, _level) AS _block"))
        .agg(*agg_exprs)
    )
    indexed_intervals = intervals
    for bound_col, segment_col in (("start", "_first"), ("end", "_end")):
        segment_lookup = segments.select(
            key, F.col("_bound").alias(bound_col), F.col("_segment").alias(segment_col)
        )
        indexed_intervals = join_lookup(
            indexed_intervals, segment_lookup, [key, bound_col]
        )
    interval_blocks = indexed_intervals.select(
        *intervals.columns, F.expr(_COVERING_BLOCKS)
    )
    return (
        join_lookup(interval_blocks, blocks, [key, "_level", "_block"], "left")
        .groupBy(intervals.columns)
        .agg(*agg_exprs)
    )
