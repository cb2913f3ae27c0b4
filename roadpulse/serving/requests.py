"""Validate and replay a log of API requests in one batch, with point-in-time results for each request."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.clock import HOUR, MINUTE, period_index
from roadpulse.operators.joins import join_lookup, join_salted
from roadpulse.operators.sequences import with_running_aggregates
from roadpulse.operators.skew import with_sorted_slices
from roadpulse.schemas import CAMERA_COLUMNS, FEEDS, READING_COLUMNS
from roadpulse.scratch import materialize
from roadpulse.serving import rules
from roadpulse.settings import SLICE_ROWS

# Requests are joined to readings in blocks of this many consecutive ranks.
_BLOCK_ROWS = 64


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply each endpoint's parameter defaults, set unused parameters to null, and add a `verdict` column."""
    endpoint, minutes, skip, limit = map(
        F.col, ["endpoint", "window_minutes", "skip_rows", "limit_rows"]
    )
    is_recent = endpoint == "recent"
    is_link = endpoint == "link"
    default_limit = F.when(is_recent, rules.DEFAULT_RECENT_LIMIT).otherwise(
        rules.DEFAULT_HISTORY_LIMIT
    )
    max_limit = F.when(is_recent, rules.MAX_RECENT_LIMIT).otherwise(
        rules.MAX_HISTORY_LIMIT
    )
    parameters = {
        "window_minutes": F.when(
            is_recent, F.coalesce(minutes, F.lit(rules.DEFAULT_MINUTES))
        ),
        "skip_rows": F.when(is_recent, F.coalesce(skip, F.lit(0))),
        "limit_rows": F.when(is_recent | is_link, F.coalesce(limit, default_limit)),
    }
    verdict = (
        F.when(endpoint.isNull() | ~endpoint.isin(rules.ENDPOINTS), "unknown_endpoint")
        .when(
            endpoint.isin("link", "cctv_by_id")
            & (F.coalesce("target_id", F.lit("")) == ""),
            "missing_id",
        )
        .when(
            ~minutes.between(rules.MIN_MINUTES, rules.MAX_MINUTES)
            | (limit > max_limit),
            "out_of_range",
        )
        .when((skip < 0) | (limit < 0), "negative_paging")
        .otherwise("ok")
    )
    return requests.withColumns(parameters).withColumn("verdict", verdict)


def _filter_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return validate_requests(requests.where(F.col("endpoint") == endpoint)).where(
        F.col("verdict") == "ok"
    )


def _find_required_buckets(
    requests: DataFrame, readings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the time buckets that contain a request or may overlap its page. `_newer` counts later readings.

    A page ends at most `skip_rows + limit_rows` readings past its request's bucket, and never before the `_oldest`
    bucket. Window partitions contain one row per bucket of a key, regardless of the number of readings.
    """
    page_bounds = requests.selectExpr(
        *keys, "_bucket", "_oldest", "bigint(skip_rows) + limit_rows AS _depth"
    )
    buckets = (
        readings.select(*keys, "_bucket")
        .unionByName(page_bounds, allowMissingColumns=True)
        .groupBy(*keys, "_bucket")
    )
    buckets = buckets.agg(
        F.count("*").alias("_events"),
        F.count_if(F.isnull("_depth")).alias("_readings"),
        F.max("_depth").alias("_depth"),
        F.min("_oldest").alias("_oldest"),
    )
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("_bucket"))
    bound_cols = {
        "_reach": F.max(F.expr("_through + _depth")).over(newest_first),
        "_oldest": F.min("_oldest").over(newest_first),
        "_newer": F.expr("_through - _readings"),
    }
    buckets = buckets.withColumn(
        "_through", F.sum("_readings").over(newest_first)
    ).withColumns(bound_cols)
    return buckets.where("_newer < _reach AND _bucket >= _oldest").select(
        *keys, "_bucket", "_newer", "_events"
    )


def _rank_events(
    events: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `events` to `buckets` and add `_rank`, the running count of readings per key, newest first."""
    bucket_keys = [*keys, "_bucket"]
    tiebreakers = ["is_reading", "link_id"]
    is_skewed = F.col("_events") > SLICE_ROWS.of(events)
    reading_flag = F.col("is_reading").cast("bigint")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("_age", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = join_lookup(events, buckets.where(~is_skewed), bucket_keys).withColumn(
        "_rank", F.sum(reading_flag).over(running_window)
    )
    if not buckets.where(is_skewed).isEmpty():
        skewed = with_sorted_slices(
            join_lookup(events, buckets.where(is_skewed), bucket_keys),
            *bucket_keys,
            "_age",
            *tiebreakers,
        )
        ranked = ranked.unionByName(
            with_running_aggregates(
                skewed,
                bucket_keys,
                "_age",
                {"_rank": (F.sum, reading_flag)},
                tiebreakers,
            )
        )
    return ranked.withColumn("_rank", F.expr("_newer + _rank")).drop(
        "_bucket", "_age", "_newer", "_events", "_oldest"
    )


def _join_pages_as_of(
    requests: DataFrame, readings: DataFrame, keys: Sequence[str], bucket_s: int
) -> DataFrame:
    """As-of join each request on `keys` to its page of readings, from `requested_at` back to `earliest`.

    Readings are first counted per time bucket to prune buckets that no page can overlap. Requests are unioned with
    the remaining readings and sorted newest first. A single running count then gives each reading its rank and each
    request the number of readings newer than it. A page is therefore a range of ranks, fetched with an equi-join.
    """

    def with_event_columns(df: DataFrame, time_col: str, is_reading: bool) -> DataFrame:
        event_cols = {
            "_bucket": period_index(time_col, bucket_s),
            "_age": -F.col(time_col),
            "is_reading": F.lit(is_reading),
        }
        return df.withColumns(event_cols)

    request_cols = [name for name in requests.columns if name not in keys]
    requests = requests.where("limit_rows > 0").withColumn(
        "_oldest", period_index("earliest", bucket_s)
    )
    requests, readings = with_event_columns(
        requests, "requested_at", False
    ), with_event_columns(readings, "timestamp", True)
    matched_readings = (
        join_lookup(readings, requests.select(*keys).distinct(), keys, "left_semi")
        if keys
        else readings
    )
    buckets = materialize(_find_required_buckets(requests, matched_readings, keys))
    ranked = materialize(
        _rank_events(readings.unionByName(requests, True), buckets, keys),
        split_by="is_reading",
    )

    blocks_expr = f"sequence((_before + 1) DIV {_BLOCK_ROWS}, (_before + limit_rows) DIV {_BLOCK_ROWS})"
    ranked_requests = ranked.where("NOT is_reading").select(
        *keys, *request_cols, F.expr("_rank + skip_rows AS _before")
    )
    ranked_readings = ranked.where("is_reading").selectExpr(
        *READING_COLUMNS, "_rank", f"_rank DIV {_BLOCK_ROWS} AS _block"
    )
    # Readings older than `earliest` sort last, so filtering them after the join does not change any positions.
    return (
        join_salted(
            ranked_requests.withColumn("_block", F.explode(F.expr(blocks_expr))),
            ranked_readings,
            [*keys, "_block"],
        )
        .withColumn("position", F.expr("int(_rank - _before)"))
        .where("position BETWEEN 1 AND limit_rows AND timestamp >= earliest")
    )


def answer_recent(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the page of readings for each valid `recent` request. Empty pages produce no rows."""
    earliest = f"requested_at - window_minutes * {MINUTE}D AS earliest"
    valid_requests = _filter_valid_requests(requests, "recent").selectExpr(
        "request_id", "requested_at", earliest, "skip_rows", "limit_rows"
    )
    return _join_pages_as_of(valid_requests, readings, [], bucket_s=MINUTE).select(
        "request_id", "position", *READING_COLUMNS
    )


def answer_history(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the response to each valid `link` request. An empty result produces one 404 row at position 0."""
    valid_requests = _filter_valid_requests(requests, "link").selectExpr(
        "request_id", "requested_at", "target_id AS link_id", "limit_rows"
    )
    unbounded_requests = valid_requests.withColumns(
        {"skip_rows": F.lit(0), "earliest": F.lit(-math.inf)}
    )
    pages = _join_pages_as_of(
        unbounded_requests, readings, ["link_id"], bucket_s=6 * HOUR
    ).drop("link_id")
    return (
        valid_requests.select("request_id", "link_id")
        .join(pages, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("position", F.lit(0)).alias("position"),
            F.when(F.col("position").isNull(), rules.NOT_FOUND)
            .otherwise(rules.OK)
            .alias("status"),
            *READING_COLUMNS,
        )
    )


def build_link_overviews(fused: DataFrame) -> DataFrame:
    """Select the dashboard columns from the fused table, including camera and notice counts."""
    return fused.select(
        *READING_COLUMNS,
        "road_name",
        "district",
        "open_incidents",
        "rain_mm",
        F.size("cameras").cast("bigint").alias("n_cameras"),
        sum(F.col(f"{feed}_count") for feed in FEEDS.values()).alias("n_notices"),
        F.greatest(*(f"{feed}_at" for feed in FEEDS.values())).alias("last_notice_at"),
    )


def build_overview_responses(requests: DataFrame, fused: DataFrame) -> DataFrame:
    """Build the response to each link request from the fused table, with status 404 for unknown links."""
    link_requests = requests.where("endpoint = 'link' AND target_id != ''").selectExpr(
        "request_id", "target_id AS link_id"
    )
    overviews = build_link_overviews(fused)
    status = (
        F.when(F.col("timestamp").isNull(), rules.NOT_FOUND)
        .otherwise(rules.OK)
        .alias("status")
    )
    return join_lookup(link_requests, overviews, ["link_id"], "left").select(
        "request_id", status, *overviews.columns
    )


def build_camera_responses(requests: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build the response to each `cctv_by_id` request, with status 404 for unknown IDs."""
    camera_requests = requests.where(F.col("endpoint") == "cctv_by_id").select(
        "request_id", "target_id"
    )
    camera_lookup = cameras.select(*CAMERA_COLUMNS, F.col("id").alias("target_id"))
    status = F.when(F.col("id").isNull(), rules.NOT_FOUND).otherwise(rules.OK)
    responses = join_lookup(camera_requests, camera_lookup, ["target_id"], "left")
    return responses.select("request_id", status.alias("status"), *CAMERA_COLUMNS)


def find_popular_links(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the links that account for at least `min_percent` of all history requests.

    Map-side partial aggregation runs before the shuffle, so exact counts cost no more than a sketch would.
    """
    link_requests = requests.where("endpoint = 'link' AND target_id != ''")
    total = link_requests.count()
    counts = link_requests.groupBy(F.col("target_id").alias("link_id")).agg(
        F.count("*").alias("estimated_requests")
    )
    popular = counts.where(F.col("estimated_requests") * 100 >= total * min_percent)
    return popular.withColumn("n_requests", F.lit(total).cast("bigint"))
