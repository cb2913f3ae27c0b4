"""Match incidents to traffic readings and measure their impact on speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import HOUR, period_index
from roadpulse.operators.intervals import aggregate_over_intervals
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.ranking import last_per_key
from roadpulse.operators.sequences import with_running_aggregates
from roadpulse.schemas import READING_COLUMNS
from roadpulse.scratch import materialize


def get_latest_incident_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each incident. Reports are full snapshots, so nulls overwrite older values."""
    return last_per_key(reports, ["incident_id"], "report_id")


def get_finished_incidents(reports: DataFrame) -> DataFrame:
    """Return the incidents that have a link ID and an end time later than their start time."""
    finished = get_latest_incident_reports(reports).where(
        "link_id IS NOT NULL AND ended_at > started_at"
    )
    return finished.select("incident_id", "link_id", "kind", "started_at", "ended_at")


def compute_speed_impact(
    reports: DataFrame, readings: DataFrame, lookback_s: int = HOUR
) -> DataFrame:
    """Compare the mean speed during each finished incident with the mean over the preceding `lookback_s` seconds."""
    incidents = materialize(get_finished_incidents(reports))
    periods = incidents.selectExpr(
        "incident_id",
        "link_id",
        "kind",
        f"""stack(2, 'before', double(started_at) - {lookback_s}, double(started_at),
                     'during', double(started_at), double(ended_at)) AS (period, start, `end`)""",
    )
    totals = aggregate_over_intervals(
        filter_valid_speeds(readings), periods, "link_id", "timestamp", "avg_speed"
    )
    pivot_columns = [
        F.expr(
            f"max({expression}) FILTER (WHERE period = '{period}') AS {metric}_{period}"
        )
        for period in ("before", "during")
        for metric, expression in (
            ("n", "n_points"),
            ("mean", "try_divide(total, n_points)"),
        )
    ]
    impact = totals.groupBy("incident_id", "link_id", "kind").agg(*pivot_columns)
    return impact.withColumn("speed_ratio", F.try_divide("mean_during", "mean_before"))


def join_readings_near_starts(
    incident_starts: DataFrame, readings: DataFrame, tolerance_s: int
) -> DataFrame:
    """Join each incident to its link's readings within `tolerance_s` seconds of any of its reported start times.

    This is a bucketed range join. An incident's start times in the same bucket merge into one contiguous interval,
    which joins only to the buckets it overlaps. A reading therefore appears at most twice per incident, regardless
    of how often the start time was corrected.
    """
    bucket_width = max(2 * tolerance_s, 1)
    start = F.col("started_at").cast("double")
    intervals = incident_starts.groupBy(
        "incident_id", "link_id", period_index(start, bucket_width)
    ).agg(
        (F.min(start) - tolerance_s).alias("earliest"),
        (F.max(start) + tolerance_s).alias("latest"),
    )
    buckets = F.sequence(
        period_index("earliest", bucket_width), period_index("latest", bucket_width)
    )
    bucketed_intervals = intervals.select(
        "incident_id",
        "link_id",
        "earliest",
        "latest",
        F.explode(buckets).alias("bucket"),
    )
    candidates = join_lookup(
        readings.withColumn("bucket", period_index("timestamp", bucket_width)),
        bucketed_intervals,
        ["link_id", "bucket"],
    )
    return candidates.where("timestamp BETWEEN earliest AND latest").select(
        "incident_id", *READING_COLUMNS
    )


def with_incident_label(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `label`: 1 if the reading falls within a finished incident on its link, otherwise 0.

    Uses a running sum of start (+1) and end (-1) events, so overlapping incidents do not duplicate readings.
    """
    deltas = get_finished_incidents(reports).selectExpr(
        "link_id",
        "stack(2, double(started_at), 1, double(ended_at), -1) AS (timestamp, change)",
    )
    deltas = materialize(
        deltas.groupBy("link_id", "timestamp").agg(F.sum("change").alias("change"))
    )
    events = readings.unionByName(deltas, allowMissingColumns=True)
    aggregates = {"ongoing": (F.sum, F.coalesce("change", F.lit(0)))}
    running_counts = with_running_aggregates(
        events, ["link_id"], "timestamp", aggregates, ties=[F.asc_nulls_last("change")]
    )
    return running_counts.where("change IS NULL").select(
        *readings.columns, F.expr("int(ongoing > 0) AS label")
    )
