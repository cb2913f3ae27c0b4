"""Current road link speeds, measured where readings exist and estimated from neighbouring links elsewhere.

The estimates solve a sparse, symmetric linear system with the conjugate gradient method. Neighbour sums use
per-junction aggregates instead of a pairwise join, so the row count stays linear in a junction's degree.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.operators.joins import fits_broadcast, join_salted
from roadpulse.operators.quantiles import exact_median
from roadpulse.scratch import IterationCheckpointer, materialize

# Maximum relative error of an estimate.
TOLERANCE = 5e-4

Join = Callable[[DataFrame, DataFrame], DataFrame]


def _adjacency_key(start: str, end: str) -> Column:
    """Build the join key for links from `start` to `end`, where NULL means any junction."""
    return F.expr(f"named_struct('start', bigint({start}), 'end', bigint({end}))")


def _with_neighbour_sums(
    links: DataFrame, join_fn: Join, **values: Column
) -> DataFrame:
    """Add a column for each entry in `values`, holding its sum over the link's neighbours.

    Neighbours are the links directly downstream and upstream. Reverse links are both but count only once,
    and a self-loop is not its own neighbour.
    """
    has_start = F.isnotnull("from_node")
    has_end = F.isnotnull("to_node")
    link_keys = [
        F.when(has_start, _adjacency_key("from_node", "NULL")),
        F.when(has_end, _adjacency_key("NULL", "to_node")),
        F.when(has_start & has_end, _adjacency_key("from_node", "to_node")),
    ]
    totals = (
        links.withColumn("port", F.explode(F.array(*link_keys)))
        .where("port IS NOT NULL")
        .groupBy("port")
    )
    totals = totals.agg(
        F.struct(*(F.sum(value).alias(name) for name, value in values.items())).alias(
            "total"
        )
    )

    is_self_loop = F.col("from_node") == F.col("to_node")
    links = links.withColumns(
        {
            name: F.when(is_self_loop, -value).otherwise(0)
            for name, value in values.items()
        }
    )
    for sign, join_key in [
        (1, F.when(has_end, _adjacency_key("to_node", "NULL"))),
        (1, F.when(has_start, _adjacency_key("NULL", "from_node"))),
        (-1, F.when(has_start & has_end, _adjacency_key("to_node", "from_node"))),
    ]:
        updated_sums = {
            name: F.col(name) + sign * F.coalesce(F.col("total")[name], F.lit(0))
            for name in values
        }
        links = (
            join_fn(links.withColumn("port", join_key), totals)
            .withColumns(updated_sums)
            .drop("port", "total")
        )
    return links


def _choose_adjacency_join(links: DataFrame) -> Join:
    """Choose a broadcast or salted join once, since the totals have at most three rows per link in every iteration."""
    size_proxy = links.select(
        F.explode(
            F.array_repeat(
                F.struct(_adjacency_key("0", "0"), F.lit(0.0), F.lit(0.0)), 3
            )
        ).alias("port")
    )
    if fits_broadcast(size_proxy):
        return lambda df, totals: df.join(F.broadcast(totals), "port", "left")
    return lambda df, totals: join_salted(materialize(df), totals, ["port"], "left")


def _solve_ratios(equations: DataFrame, join_fn: Join) -> DataFrame:
    """Solve for `ratio` by preconditioned conjugate gradients until `residual` bounds the error within `TOLERANCE`.

    Each equation's `diagonal` exceeds the sum of its other coefficients by at least 1, so the maximum residual bounds
    the error. Uses the Chronopoulos-Gear recurrences, which need only one reduction per iteration.
    """
    checkpointer = IterationCheckpointer()
    scaled_residual = F.col("residual") / F.col("diagonal")
    state = equations.withColumns({"direction": F.lit(0.0), "effect": F.lit(0.0)})
    alpha = 1.0
    prev_gamma = None
    while True:
        state = checkpointer.advance(
            _with_neighbour_sums(state, join_fn, around=scaled_residual)
        )
        matvec = F.col("residual") - F.col("around")
        gamma, delta, max_residual, min_ratio = state.agg(
            F.sum(scaled_residual * F.col("residual")),
            F.sum(scaled_residual * matvec),
            F.max(F.abs("residual")),
            F.min("ratio"),
        ).first()
        if not gamma or not max_residual > TOLERANCE * min_ratio:
            return state
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / alpha)
        prev_gamma = gamma
        direction = scaled_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("effect")
        updates = {
            "ratio": F.col("ratio") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
        }
        state = state.withColumns(
            {"direction": direction, "effect": direction_matvec, **updates}
        )


def build_speed_map(road_links: DataFrame, readings: DataFrame) -> DataFrame:
    """Return `speed`, its `ratio` to the speed limit, and its `source` for each link with a speed limit.

    Links with valid `readings` are `measured` and use the median speed. The rest are `estimated` as the mean ratio of
    their neighbours and one virtual neighbour set to the mean of all measured ratios. The virtual neighbour provides
    an estimate for links not connected to any measured link. If no link is measured, ratio and speed are null.
    """
    medians = exact_median(
        filter_valid_speeds(readings), ["link_id"], "avg_speed", "median"
    )
    links = road_links.where("speed_limit > 0").join(medians, "link_id", "left")
    ratio = F.expr("median / speed_limit AS ratio")
    links = materialize(
        links.select("link_id", "from_node", "to_node", "speed_limit", ratio)
    )
    measured, estimated = links.where("ratio IS NOT NULL"), links.where("ratio IS NULL")
    mean_ratio = links.agg(F.avg("ratio")).first()[0]
    if mean_ratio is not None:
        # Normalize by the mean ratio and initialize every estimate to 1.
        join_fn = _choose_adjacency_join(links)
        deviation = F.coalesce(F.try_divide("ratio", F.lit(mean_ratio)) - 1, F.lit(0.0))
        equations = _with_neighbour_sums(
            links, join_fn, diagonal=F.lit(1), residual=deviation
        ).where("ratio IS NULL")
        equations = materialize(
            equations.withColumns(
                {"diagonal": F.col("diagonal") + 1, "ratio": F.lit(1.0)}
            )
        )
        estimated = _solve_ratios(equations, join_fn).withColumn(
            "ratio", F.col("ratio") * mean_ratio
        )
    measured, estimated = (
        df.selectExpr(
            "link_id", f"'{source}' AS source", "ratio", "ratio * speed_limit AS speed"
        )
        for source, df in (("measured", measured), ("estimated", estimated))
    )
    return measured.union(estimated)
