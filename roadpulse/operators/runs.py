"""Gaps and islands: find maximal runs of consecutive matching rows per slice, then merge across slice boundaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.operators.sequences import Measure
from roadpulse.operators.skew import SLICE, scale_partitions, with_slices


def find_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    match_cols: Sequence[str],
    keep: Column,
    measures: Mapping[str, Measure] | None = None,
    max_gap: float | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal `match_cols`, ordered by `time_col` and `ties`.

    A time gap greater than `max_gap` also ends a run. The result has `key`, `match_cols`, `started_at`, `ended_at`,
    `n_rows`, the `measures`, and `is_last`, which flags the key's final run. Only runs that satisfy the `keep`
    predicate are returned.
    """
    measures = {
        "started_at": (F.min, F.col(time_col)),
        "ended_at": (F.max, F.col(time_col)),
        "n_rows": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    aggs = [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]

    def assign_run_ids(
        segments: DataFrame, window: WindowSpec, may_continue: Column
    ) -> DataFrame:
        continues_run = may_continue
        for name in match_cols:
            continues_run &= F.col(name) == F.lag(name).over(window)
        if max_gap is not None:
            continues_run &= (
                F.col("started_at") - F.lag("ended_at").over(window) <= max_gap
            )
        flagged = segments.withColumns(
            {
                "_starts": F.when(continues_run, 0).otherwise(1),
                "_final": F.lead("ended_at").over(window).isNull(),
            }
        )
        return flagged.withColumn(
            "_run",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )

    df = scale_partitions(with_slices(df, [key], time_col), df.count(), key, SLICE)
    df = df.withColumns({name: expr for name, (_, expr) in measures.items()})
    slice_window = Window.partitionBy(key, SLICE).orderBy(time_col, *ties)
    # A single row between two other runs is a complete run. Filter these early to avoid an aggregation group for each.
    is_single_row_run = (
        (F.col("_run") > 1) & (F.col("_starts") == 1) & (F.col("_next_starts") == 1)
    )
    slice_runs = (
        assign_run_ids(df, slice_window, F.lit(True))
        .withColumn("_next_starts", F.lead("_starts", 1, 0).over(slice_window))
        .where(~is_single_row_run | keep)
        .groupBy(key, SLICE, F.col("_run").alias("_piece"), *match_cols)
        .agg(*aggs, F.max("_final").alias("_closes_slice"))
    )

    # At most two runs per slice touch a boundary. A key's boundary runs share one window partition for merging;
    # interior runs stay partitioned by slice.
    is_first_in_slice = F.col("_piece") == 1
    is_boundary = is_first_in_slice | F.col("_closes_slice")
    slice_runs = slice_runs.where(is_boundary | keep).withColumn(
        "_inside", F.when(~is_boundary, F.col(SLICE))
    )
    return (
        assign_run_ids(
            slice_runs,
            Window.partitionBy(key, "_inside").orderBy(SLICE, "_piece"),
            is_first_in_slice,
        )
        .groupBy(key, "_inside", "_run", *match_cols)
        .agg(*aggs, F.max(F.col("_final") & is_boundary).alias("is_last"))
        .where(keep)
        .drop("_inside", "_run")
    )
