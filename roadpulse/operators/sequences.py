"""Skew-tolerant window operations over the ordered rows of each key.

A window partitioned by the key alone would sort a hot key in a single task. These operators partition by key and
slice instead, and add a boundary row to each slice that summarizes the rest of the key. The boundary rows come from
a small pre-aggregate, so the full data is shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.clock import DAY, period_index
from roadpulse.operators.skew import SLICE, with_slices
from roadpulse.settings import SLICE_ROWS

# An aggregate function that can merge its own partial results (sum, min or max), and its input expression.
Measure = tuple[Callable[[str], Column], Column]

_CARRIED = "_carried"


def _with_boundary_window(
    df: DataFrame, boundary_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add the window `columns` to `df`. Rows of `boundary_df` are included in the windows but not in the result."""
    combined = df.unionByName(
        boundary_df.withColumn(_CARRIED, F.lit(True)), allowMissingColumns=True
    )
    return (
        combined.withColumns(dict(columns))
        .where(F.col(_CARRIED).isNull())
        .drop(_CARRIED, SLICE)
    )


def _with_adjacent_row(
    df: DataFrame, key: str, time_col: str, columns: Mapping[str, str], step: int
) -> DataFrame:
    df = with_slices(df, [key], time_col)
    agg_fn = F.max_by if step < 0 else F.min_by
    required_cols = dict.fromkeys([time_col, *columns.values()])
    bounds = df.groupBy(key, SLICE).agg(
        *(agg_fn(name, time_col).alias(name) for name in required_cols)
    )
    target_slice = F.lead(SLICE, -step).over(Window.partitionBy(key).orderBy(SLICE))
    boundary_df = bounds.withColumn(SLICE, target_slice).where(F.col(SLICE).isNotNull())
    window = Window.partitionBy(key, SLICE).orderBy(time_col)
    return _with_boundary_window(
        df,
        boundary_df,
        {alias: F.lead(src, step).over(window) for alias, src in columns.items()},
    )


def with_previous(df: DataFrame, key: str, time_col: str, **columns: str) -> DataFrame:
    """Add lag columns, given as `new_name="column"`, regardless of the time gap. Times must be unique per key."""
    return _with_adjacent_row(df, key, time_col, columns, step=-1)


def with_next(df: DataFrame, key: str, time_col: str, **columns: str) -> DataFrame:
    """Add lead columns, given as `new_name="column"`, regardless of the time gap. Times must be unique per key."""
    return _with_adjacent_row(df, key, time_col, columns, step=1)


def _known(timestamp: Column, value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.struct(timestamp.alias("at"), value.alias("value"))
    )


def non_null_boundary_aggs(time_col: str, value_col: str) -> list[Column]:
    """Return aggregates for the row count (`_rows`) and the `_first` and `_last` rows with a non-null `value_col`."""
    observed_at = F.when(F.col(value_col).isNotNull(), F.col(time_col))
    return [
        F.count("*").alias("_rows"),
        _known(F.min(observed_at), F.min_by(value_col, observed_at)).alias("_first"),
        _known(F.max(observed_at), F.max_by(value_col, observed_at)).alias("_last"),
    ]


def with_nearest_values(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    daily_bounds: DataFrame | None = None,
) -> DataFrame:
    """Add `before` and `after`: the nearest preceding and following non-null `value_col`, as (`at`, `value`) structs.

    Pass `daily_bounds` if `non_null_boundary_aggs` has already been computed per key and `day_no`. This saves two
    scans of `df`, unless one of those groups is too large for a single task.
    """

    def build_nearest_cols(
        lag_col: str, lead_col: str, window: str
    ) -> dict[str, Column]:
        return {
            "before": F.expr(f"lag({lag_col}) IGNORE NULLS OVER ({window})"),
            "after": F.expr(f"lead({lead_col}) IGNORE NULLS OVER ({window})"),
        }

    if (
        daily_bounds is not None
        and daily_bounds.where(F.col("_rows") > SLICE_ROWS.of(df)).isEmpty()
    ):
        df = df.withColumn(SLICE, period_index(time_col, DAY))
        bounds = daily_bounds.withColumnRenamed("day_no", SLICE)
    else:
        df = with_slices(df, [key], time_col)
        bounds = df.groupBy(key, SLICE).agg(
            *non_null_boundary_aggs(time_col, value_col)
        )
    boundary_df = (
        bounds.withColumns(
            build_nearest_cols(
                "_last", "_first", f"PARTITION BY `{key}` ORDER BY {SLICE}"
            )
        )
        .select(key, SLICE, F.explode(F.array("before", "after")).alias("_known"))
        .withColumn(time_col, F.col("_known.at"))
    )
    nearest_cols = build_nearest_cols(
        "_known", "_known", f"PARTITION BY `{key}`, {SLICE} ORDER BY `{time_col}`"
    )
    df = df.withColumn("_known", _known(F.col(time_col), F.col(value_col)))
    return _with_boundary_window(df, boundary_df, nearest_cols).drop("_known")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Mapping[str, Measure],
    ties: Sequence[Column | str] = (),
    period: int = DAY,
) -> DataFrame:
    """Add each measure as a running aggregate per key, including the current row, ordered by `order_col` and `ties`."""
    df = with_slices(df, keys, order_col, period).withColumns(
        {name: expr for name, (_, expr) in measures.items()}
    )
    slice_totals = df.groupBy(*keys, SLICE).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items())
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_df = slice_totals.withColumns(
        {name: agg_fn(name).over(preceding) for name, (agg_fn, _) in measures.items()}
    )
    window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(F.asc_nulls_first(order_col), *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _with_boundary_window(
        df,
        boundary_df,
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in measures.items()},
    )


def with_rolling_sum(
    df: DataFrame, key: str, time_col: str, value_col: str, duration: int
) -> DataFrame:
    """Add `n_window` and `window_sum`: the row count and sum of `value_col` over the trailing `duration`, inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time is bucketed into
    periods of `duration`, so that each window is the tail of one period plus the head of the next. Each row is
    duplicated, as head for windows ending in its own period and as tail for those ending in the next, and two running
    sums in opposite directions compute every window in linear time. Nothing is subtracted, so an extreme value cannot
    corrupt later windows.
    """
    period_no = period_index(time_col, duration)
    is_head = F.col("_is_head")
    exploded = df.withColumn("_is_head", F.explode(F.lit([True, False]))).withColumns(
        {
            "_period": F.when(is_head, period_no - 1).otherwise(period_no),
            "_position": F.when(is_head, F.col(time_col) - duration).otherwise(
                F.col(time_col)
            ),
            "_head_n": is_head.cast("bigint"),
            "_head_sum": F.when(is_head, F.col(value_col)).otherwise(0.0),
            "_tail_n": (~is_head).cast("bigint"),
            "_tail_sum": F.when(~is_head, F.col(value_col)).otherwise(0.0),
        }
    )
    exploded = with_slices(exploded, [key], "_position")
    sort_fns = {
        "_head_n": F.asc,
        "_head_sum": F.asc,
        "_tail_n": F.desc_nulls_first,
        "_tail_sum": F.desc_nulls_first,
    }

    def build_sums(
        partition_cols: Sequence[str], order_col: str, *ties: str, frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return {
            name: F.sum(name).over(window.orderBy(sort_fn(order_col), *ties))
            for name, sort_fn in sort_fns.items()
        }

    totals = exploded.groupBy(key, "_period", SLICE).agg(
        *(F.sum(name).alias(name) for name in sort_fns)
    )
    boundary_df = totals.withColumns(
        build_sums([key, "_period"], SLICE, frame_end=-1)
    ).dropna("all", subset=list(sort_fns))
    summed = _with_boundary_window(
        exploded,
        boundary_df,
        build_sums([key, "_period", SLICE], "_position", "_is_head", frame_end=0),
    )
    return summed.where(is_head).select(
        *df.columns,
        F.expr("_head_n + _tail_n AS n_window"),
        F.expr("_head_sum + _tail_sum AS window_sum"),
    )
