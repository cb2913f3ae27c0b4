"""Aggregate link readings by road, by district and across junctions.

Readings are pre-aggregated to one row per link and hour before any join, so frequently polled links neither bias
the results nor skew the shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import (
    LINK_HOUR_KEYS,
    compute_hourly_means,
    compute_hourly_medians,
)
from roadpulse.functions.clock import hour_start, utc_day
from roadpulse.operators.joins import join_lookup, join_salted
from roadpulse.operators.quantiles import exact_median
from roadpulse.scratch import materialize


def compute_hourly_travel_times(readings: DataFrame) -> DataFrame:
    """Compute the median `travel_time_s` per link and hour, using only positive travel times."""
    valid_readings = readings.where("travel_time > 0").withColumn(
        "hour_start", hour_start()
    )
    return exact_median(
        valid_readings, LINK_HOUR_KEYS, "travel_time", "travel_time_s"
    ).drop("n_rows")


def compute_road_travel_times(readings: DataFrame, road_links: DataFrame) -> DataFrame:
    """Sum link travel times per road and hour, and flag whether all of the road's links were measured."""
    named_links = road_links.where(F.col("road_name").isNotNull()).select(
        "link_id", "road_name"
    )
    link_counts = named_links.groupBy("road_name").agg(F.count("*").alias("n_links"))
    road_hours = (
        compute_hourly_travel_times(readings)
        .join(named_links, "link_id")
        .groupBy("road_name", "hour_start")
        .agg(
            F.count("*").alias("n_measured"),
            F.sum("travel_time_s").alias("travel_time_s"),
        )
    )
    return road_hours.join(link_counts, "road_name").selectExpr(
        "road_name",
        "hour_start",
        "n_links",
        "n_measured",
        "travel_time_s",
        "n_measured = n_links AS complete",
    )


def compute_district_rollup(readings: DataFrame, road_links: DataFrame) -> DataFrame:
    """Compute mean speed per district and day, per district, and overall, weighting all link-hours equally."""
    link_days = (
        compute_hourly_means(readings)
        .groupBy("link_id", utc_day("hour_start").alias("day"))
        .agg(F.count("*").alias("hours"), F.sum("speed").alias("speed_sum"))
    )
    totals = (
        link_days.join(road_links.select("link_id", "district"), "link_id")
        .rollup(F.col("district"), F.col("day"))
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'district_day' WHEN 1 THEN 'district' ELSE 'all' END AS level"
            ),
            F.count_distinct("link_id").alias("n_links"),
            F.sum("hours").alias("n_link_hours"),
            F.expr("sum(speed_sum) / sum(hours) AS mean_speed"),
        )
    )
    return totals.where("n_links > 0").select(
        "level", "district", "day", "n_links", "n_link_hours", "mean_speed"
    )


def with_adjacent_link_flag(
    link_hours: DataFrame, flagged_hours: DataFrame, flag_column: str, ahead: bool
) -> DataFrame:
    """Add `flag_column`, indicating whether an adjacent link appears in `flagged_hours` for the same hour.

    Checks downstream links if `ahead` is true and upstream links otherwise, excluding the reverse link.
    Both inputs must have `from_node`, `to_node` and `hour_start` columns.
    """
    junction, opposite_node = (
        ("to_node", "from_node") if ahead else ("from_node", "to_node")
    )
    neighbours = flagged_hours.where("from_node != to_node").select(
        F.col(opposite_node).alias(junction),
        "hour_start",
        F.col(junction).alias("beyond"),
    )
    # The min and max neighbouring node per junction are enough to detect a node other than the link's opposite end.
    # This avoids a many-to-many join between the links that meet at a junction.
    node_bounds = neighbours.groupBy(junction, "hour_start").agg(
        F.min("beyond").alias("least"), F.max("beyond").alias("most")
    )
    is_reverse_only = F.col("least").eqNullSafe(F.col(opposite_node)) & F.col(
        "most"
    ).eqNullSafe(F.col(opposite_node))
    joined = join_lookup(
        link_hours, materialize(node_bounds), [junction, "hour_start"], "left"
    )
    return joined.select(
        *link_hours.columns,
        (F.col("least").isNotNull() & ~is_reverse_only).alias(flag_column),
    )


def compute_neighbour_correlation(
    readings: DataFrame, road_links: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly median speeds between each link and each link directly downstream."""
    link_nodes = road_links.select("link_id", "from_node", "to_node")
    link_hours = materialize(
        compute_hourly_medians(readings).drop("n_rows").join(link_nodes, "link_id")
    )
    link_hours = link_hours.join(
        link_hours.groupBy("link_id").count().where(F.col("count") >= min_hours),
        "link_id",
        "left_semi",
    )
    upstream = link_hours.selectExpr(
        "to_node AS node", "hour_start", "link_id", "median_speed AS x"
    )
    downstream = link_hours.selectExpr(
        "from_node AS node",
        "hour_start",
        "link_id AS next_link_id",
        "median_speed AS y",
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        join_salted(upstream.dropna(), downstream, ["node", "hour_start"])
        .where("link_id != next_link_id")
        .groupBy("link_id", "next_link_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation"
            ),
        )
        .where(F.col("n_hours") >= min_hours)
    )
