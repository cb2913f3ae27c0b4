"""Completeness and timeliness audits for the pipeline from the link list to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import HOUR, MINUTE, epoch_seconds, hour_start
from roadpulse.functions.numbers import is_finite
from roadpulse.ingest.messages import deduplicate_by_arrival, filter_to_time_ranges
from roadpulse.ingest.polls import REJECT_REASONS
from roadpulse.operators.quantiles import exact_percentiles
from roadpulse.operators.runs import find_runs
from roadpulse.operators.sequences import with_previous, with_running_aggregates
from roadpulse.operators.skew import with_sorted_slices
from roadpulse.schemas import READING_COLUMNS, READING_KEY
from roadpulse.scratch import materialize
from roadpulse.serving.rules import DEFAULT_MINUTES
from roadpulse.sources.link_list import parse_link_ids

DELIVERY_STATUSES = ["equal", "different", "lost", "pending"]
LATE_AFTER_S = 600
EARLY_BEFORE_S = -1
FRESH_FOR_S = DEFAULT_MINUTES * MINUTE

# Offsets are grouped into buckets of at least this size. The size grows as needed to limit the number of buckets.
_MIN_OFFSET_BUCKET_SIZE = 1_000_000
_MAX_OFFSET_BUCKETS = 4096


def audit_link_coverage(
    lines: DataFrame, readings: DataFrame, now: float, stale_after_s: float = HOUR
) -> DataFrame:
    """Return every listed or stored link with its `status`: `unlisted`, `never_seen`, `stale` or `live`."""
    listed_links = parse_link_ids(lines).select("link_id", F.lit(True).alias("listed"))
    counts = (
        listed_links.unionByName(readings.select(READING_KEY), allowMissingColumns=True)
        .groupBy("link_id")
        .agg(
            F.count("listed").alias("times_listed"),
            F.count("timestamp").alias("n_readings"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    status = (
        F.when(F.col("times_listed") == 0, "unlisted")
        .when(F.col("n_readings") == 0, "never_seen")
        .when(now - F.col("last_seen") > stale_after_s, "stale")
        .otherwise("live")
    )
    return counts.withColumn("status", status)


def compute_cadence(readings: DataFrame, fresh_for_s: float = FRESH_FOR_S) -> DataFrame:
    """Summarize the time gaps between each link's consecutive readings, regardless of their values.

    `fresh_share` is the fraction of time between a link's first and last readings during which its latest reading
    was at most `fresh_for_s` seconds old, and so could appear on a recent page.
    """
    lagged = with_previous(
        readings.select(READING_KEY), "link_id", "timestamp", before="timestamp"
    )
    gaps = materialize(
        lagged.selectExpr("link_id", "timestamp", "timestamp - before AS gap").dropna()
    )
    max_gap = F.max("gap").alias("max_gap_s")
    fresh_share = (F.sum(F.least("gap", F.lit(fresh_for_s))) / F.sum("gap")).alias(
        "fresh_share"
    )
    summary = exact_percentiles(
        gaps,
        ["link_id"],
        "gap",
        {"p50_gap_s": 50, "p95_gap_s": 95},
        max_gap,
        fresh_share,
    )
    return summary.selectExpr(
        "link_id",
        "n_rows AS n_gaps",
        "p50_gap_s",
        "p95_gap_s",
        "max_gap_s",
        "fresh_share",
    )


def find_failure_streaks(poll_results: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of consecutive failed polls per link, with the most frequent reason and whether polling recovered."""
    polls = materialize(
        poll_results.selectExpr(
            "poll_id", "link_id", "fetched_at", "reason", "isnotnull(reason) failed"
        )
    )
    polls = with_sorted_slices(polls, "link_id", "fetched_at", "poll_id")
    aggregates = {
        reason: (F.sum, F.col("reason").eqNullSafe(reason).cast("int"))
        for reason in REJECT_REASONS
    }
    aggregates["first_poll"] = (F.min, F.struct("fetched_at", "poll_id"))
    is_failure_streak = F.col("failed") & (F.col("n_rows") >= min_polls)
    streaks = find_runs(
        polls,
        "link_id",
        "fetched_at",
        ["failed"],
        is_failure_streak,
        aggregates,
        ties=["poll_id"],
    )
    sort_keys = [
        F.struct((-F.col(reason)).alias("rarity"), F.lit(reason).alias("name"))
        for reason in REJECT_REASONS
    ]
    return streaks.select(
        F.col("first_poll.poll_id").alias("first_poll_id"),
        "link_id",
        F.col("started_at").alias("first_fetch"),
        F.col("ended_at").alias("last_fetch"),
        F.col("n_rows").alias("n_polls"),
        F.least(*sort_keys)["name"].alias("main_reason"),
        (~F.col("is_last")).alias("recovered"),
    )


def summarize_lag_by_hour(decoded: DataFrame) -> DataFrame:
    """Count late, early and out-of-order readings per topic partition and hour."""
    lags = materialize(
        decoded.where(is_finite("timestamp")).select(
            "msg_partition",
            "msg_offset",
            "timestamp",
            hour_start(F.unix_seconds("appended_at")).alias("hour_start"),
            (epoch_seconds("appended_at") - F.col("timestamp")).alias("lag"),
        )
    )
    min_offset, max_offset = (
        offset or 0
        for offset in lags.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    )
    bucket_size = max(
        _MIN_OFFSET_BUCKET_SIZE, (max_offset - min_offset) // _MAX_OFFSET_BUCKETS
    )
    aggregates = {"newest": (F.max, F.col("timestamp"))}
    with_running_max = with_running_aggregates(
        lags, ["msg_partition"], "msg_offset", aggregates, period=bucket_size
    )
    return with_running_max.groupBy("msg_partition", "hour_start").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("lag") > LATE_AFTER_S).alias("n_late"),
        F.count_if(F.col("lag") < EARLY_BEFORE_S).alias("n_early"),
        F.count_if(F.col("timestamp") < F.col("newest")).alias("n_out_of_order"),
        F.max("lag").alias("max_lag_s"),
    )


def reconcile_messages(decoded: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile published readings against the store, returning each one's delivery status in `fate`.

    The status is `equal` or `different` if the key exists in the store. Otherwise it is `lost` if the store already
    holds a reading with the same or a later timestamp, and `pending` if not.
    """
    high_watermark = readings.agg(F.max("timestamp")).first()[0]
    values = F.struct("avg_speed", "travel_time")
    status = (
        F.when(values == F.col("stored"), "equal")
        .when(F.col("stored").isNotNull(), "different")
        .when(F.col("timestamp") <= F.lit(high_watermark), "lost")
        .otherwise("pending")
    )
    published = materialize(deduplicate_by_arrival(decoded).select(READING_COLUMNS))
    stored = filter_to_time_ranges(readings, published).select(
        *READING_KEY, values.alias("stored")
    )
    return published.join(stored, READING_KEY, "left").select(
        *READING_COLUMNS, status.alias("fate")
    )


def count_statuses_per_link(reconciled: DataFrame) -> DataFrame:
    return reconciled.groupBy("link_id").agg(
        *(
            F.count_if(F.col("fate") == status).alias(f"n_{status}")
            for status in DELIVERY_STATUSES
        )
    )
