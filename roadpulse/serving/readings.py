"""Pagination, history and statistics queries over the stored readings."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.clock import MINUTE
from roadpulse.functions.numbers import is_finite, format_two_decimals
from roadpulse.operators.ranking import (
    first_per_key,
    last_per_key,
    number_rows,
    top_per_key,
)
from roadpulse.schemas import READING_COLUMNS, READING_KEY
from roadpulse.serving import rules
from roadpulse.sources.tables import VersionedTable

# Largest `skip + limit` served by a top-K heap in each task. Deeper pages require a distributed sort.
MAX_HEAP_ROWS = 10_000

HISTORY_DOCUMENT_SCHEMA = (
    "link_id string, readings array<struct<avg_speed: double, travel_time: int, timestamp: double>>, "
    "n_returned int, n_stored bigint"
)


def get_latest_timestamp(readings: DataFrame) -> float:
    """Return the maximum timestamp, used as the store's current time, or 0 if there are no readings."""
    return readings.agg(F.max("timestamp")).first()[0] or 0.0


def _paginate(
    readings: DataFrame, order_by: Sequence[Column | str], skip: int, limit: int
) -> DataFrame:
    if skip + limit <= MAX_HEAP_ROWS:
        page = readings.orderBy(*order_by).offset(skip).limit(limit)
        position = F.row_number().over(Window.orderBy(*order_by))
    else:
        page = number_rows(readings, order_by, "_place").where(
            F.col("_place").between(skip + 1, skip + limit)
        )
        position = (F.col("_place") - skip).cast("int")
    return page.select(position.alias("position"), *READING_COLUMNS)


def recent(
    readings: DataFrame,
    minutes: int = rules.DEFAULT_MINUTES,
    skip: int = 0,
    limit: int = rules.DEFAULT_RECENT_LIMIT,
    now: float | None = None,
) -> DataFrame:
    """Return one page of readings since `minutes` before `now` (default: the current time), newest first.

    There is no upper bound, so readings with a timestamp after `now` are included.
    """
    rules.check_range("minutes", minutes, rules.MIN_MINUTES, rules.MAX_MINUTES)
    rules.check_range("skip", skip, 0)
    rules.check_range("limit", limit, 0, rules.MAX_RECENT_LIMIT)
    since = (time.time() if now is None else now) - minutes * MINUTE
    return _paginate(
        readings.where(F.col("timestamp") >= since),
        [F.desc("timestamp"), "link_id"],
        skip,
        limit,
    )


def deduplicate_by_link(page: DataFrame) -> DataFrame:
    """Keep the first row per link on a page. This runs after pagination, so links outside the page are omitted."""
    return first_per_key(page, ["link_id"], "position").select(
        *READING_COLUMNS, "position"
    )


def get_link_history(
    readings: DataFrame, link_id: str, limit: int = rules.DEFAULT_HISTORY_LIMIT
) -> DataFrame:
    """Return the latest readings for one link, regardless of age."""
    rules.check_range("limit", limit, 0, rules.MAX_HISTORY_LIMIT)
    return _paginate(
        readings.where(F.col("link_id") == link_id), [F.desc("timestamp")], 0, limit
    )


def get_latest_per_link(readings: DataFrame) -> DataFrame:
    return last_per_key(readings.select(READING_COLUMNS), ["link_id"], "timestamp")


def statistics(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the unweighted mean speed and reading count per link. Also supports streaming DataFrames."""
    return readings.groupBy("link_id").agg(
        F.avg("avg_speed").alias("avg_speed_mean"),
        F.count("*").alias("count"),
        *extra_aggs,
    )


def format_statistics_table(readings: DataFrame) -> DataFrame:
    """Format the per-link statistics for display on the dashboard."""
    label = F.concat(format_two_decimals(F.col("avg_speed_mean")), F.lit(" km/h"))
    return statistics(readings).select("link_id", label.alias("mean_label"), "count")


def count_results(readings: DataFrame, now: float) -> DataFrame:
    """Return one row with the counts displayed alongside the default recent page and the statistics."""
    in_window = F.col("timestamp") >= now - rules.DEFAULT_MINUTES * MINUTE
    per_link = readings.groupBy("link_id").agg(
        F.count_if(in_window).alias("recent"), F.count("*").alias("stored")
    )
    return per_link.selectExpr(
        "coalesce(sum(recent), 0) AS n_in_window",
        f"least(coalesce(sum(recent), 0), {rules.DEFAULT_RECENT_LIMIT}) AS n_recent",
        "count(*) AS n_links",
        "coalesce(sum(stored), 0) AS n_readings",
    )


def sample_readings(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return up to `count` arbitrary readings with row numbers. This is a cheap limit, not a random sample."""
    position = F.row_number().over(Window.orderBy(*READING_KEY))
    return readings.limit(count).select(position.alias("position"), *READING_COLUMNS)


def find_invalid_fields(readings: DataFrame) -> DataFrame:
    """Return one row per field that is invalid in a response: null, or non-finite and so not valid JSON."""
    speed_error = F.when(F.col("avg_speed").isNull(), "missing").when(
        ~is_finite("avg_speed"), "not_finite"
    )
    time_error = F.when(F.col("travel_time").isNull(), "missing")
    errors = readings.withColumns({"avg_speed": speed_error, "travel_time": time_error})
    fields = ["avg_speed", "travel_time"]
    return (
        errors.dropna("all", subset=fields)
        .unpivot(["link_id", "timestamp"], fields, "field", "problem")
        .dropna()
    )


def build_history_documents(
    readings: DataFrame, limit: int = rules.DEFAULT_HISTORY_LIMIT
) -> DataFrame:
    """Build one history response row per link. Readings are capped at `limit` before being collected into arrays."""
    rules.check_range("limit", limit, 1, rules.MAX_HISTORY_LIMIT)
    latest = top_per_key(readings, ["link_id"], [F.desc("timestamp")], limit)
    entries = F.collect_list(
        F.struct(
            "position",
            F.struct("avg_speed", "travel_time", "timestamp").alias("reading"),
        )
    )
    histories = latest.groupBy("link_id").agg(
        F.sort_array(entries)["reading"].alias("readings")
    )
    totals = readings.groupBy("link_id").agg(F.count("*").alias("n_stored"))
    return histories.withColumn("n_returned", F.size("readings")).join(
        totals, "link_id"
    )


def export_histories(
    spark: SparkSession, readings: DataFrame, path: str
) -> VersionedTable:
    """Write the output of `build_history_documents` to the serving table at `path`, replacing any earlier export."""
    table = VersionedTable(spark, path, HISTORY_DOCUMENT_SCHEMA, ["link_id"])
    table.replace(build_history_documents(readings))
    return table
