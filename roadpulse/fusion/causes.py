"""Attribute link delay to rush hours, incidents on the link, downstream queues or rain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import LINK_HOUR_KEYS, WEEK_SLOT_KEYS, with_week_slot
from roadpulse.functions.clock import HOUR, hour_start
from roadpulse.fusion.incidents import get_latest_incident_reports
from roadpulse.fusion.roads import compute_hourly_travel_times, with_adjacent_link_flag
from roadpulse.fusion.weather import DISTRICT_HOUR_KEYS, build_forecast_intervals
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.spans import find_covering_spans
from roadpulse.scratch import materialize

CAUSES = ["rush_hour", "incident", "queue", "rain", "other"]

FREE_FLOW_PERCENTILE = 0.15
# Above this multiple of its usual travel time, a link causes queues on its upstream links.
QUEUE_FACTOR = 1.5
# At or below this multiple of its usual travel time, a link has recovered from an incident.
RECOVERED_FACTOR = 1.1


def _close_recovered_incidents(
    incidents: DataFrame, link_hours: DataFrame
) -> DataFrame:
    """Close each open incident at the first subsequent hour in which its link has recovered, if any.

    Many incidents are never reported closed. Window partitions contain at most two rows per link-hour.
    """
    typical_travel_time = F.median("travel_time_s").over(
        Window.partitionBy(*WEEK_SLOT_KEYS)
    )
    with_baseline = with_week_slot(link_hours, "hour_start").withColumn(
        "typical_s", typical_travel_time
    )
    recovered_hours = with_baseline.where(
        F.col("travel_time_s") <= RECOVERED_FACTOR * F.col("typical_s")
    )
    open_starts = (
        incidents.where("ended_at IS NULL")
        .select("link_id", hour_start("started_at").alias("at"))
        .distinct()
    )
    events = open_starts.unionByName(
        recovered_hours.selectExpr(
            "link_id", "hour_start AS at", "hour_start AS calm_at"
        ),
        True,
    )
    # An incident start sorts before a recovery in the same hour, so only later hours can close the incident.
    latest_first_window = Window.partitionBy("link_id").orderBy(F.desc("at"), "calm_at")
    inferred_ends = events.withColumn(
        "ended_at", F.min("calm_at").over(latest_first_window)
    ).where("calm_at IS NULL")
    closed_incidents = incidents.where("ended_at IS NOT NULL").select(
        "link_id", "started_at", "ended_at"
    )
    return closed_incidents.union(inferred_ends.select("link_id", "at", "ended_at"))


def _get_incident_hours(incidents: DataFrame, link_hours: DataFrame) -> DataFrame:
    """Return the link-hours that overlap an incident, limited to time ranges with readings for any link.

    The limit ensures that an outlier timestamp extends an open incident by one hour rather than the entire gap.
    """
    spans = F.lit(
        [list(span) for span in find_covering_spans(link_hours, F.col("hour_start"))]
    ).cast("array<array<bigint>>")
    valid_incidents = incidents.where(
        "started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)"
    )
    overlap_start = F.greatest(hour_start("started_at"), F.col("span")[0])
    overlap_end = F.least(F.col("ended_at") - 1, F.col("span")[1])
    incident_hour = F.explode(
        F.when(
            overlap_start <= overlap_end,
            F.sequence(overlap_start, overlap_end, F.lit(HOUR)),
        )
    ).alias("hour_start")
    incident_spans = valid_incidents.withColumn("span", F.explode(spans))
    return incident_spans.select(
        "link_id", incident_hour, F.lit(True).alias("incident")
    ).distinct()


def _with_baselines(link_hours: DataFrame) -> DataFrame:
    """Add `free_flow_s` per link and `usual_s` per link and time of week. Expects one row per link-hour."""
    free_flow = F.percentile("travel_time_s", FREE_FLOW_PERCENTILE).over(
        Window.partitionBy("link_id")
    )
    baseline_median = F.median(
        F.expr("if(incident OR rain, NULL, travel_time_s)")
    ).over(Window.partitionBy(*WEEK_SLOT_KEYS))
    with_free_flow = with_week_slot(link_hours, "hour_start").withColumn(
        "free_flow_s", free_flow
    )
    return with_free_flow.withColumn(
        "usual_s", F.greatest(baseline_median, "free_flow_s")
    )


def _with_queue_flag(
    link_hours: DataFrame, incident_hours: DataFrame, road_links: DataFrame
) -> DataFrame:
    """Add `queue`: whether a downstream link, excluding the reverse link, had an incident or was unusually slow."""
    node_hour_columns = ["from_node", "to_node", "hour_start"]
    slow_hours = link_hours.where(
        F.col("travel_time_s") > QUEUE_FACTOR * F.col("usual_s")
    ).select(node_hour_columns)
    blocked_hours = slow_hours.union(
        incident_hours.join(road_links, "link_id").select(node_hour_columns)
    )
    return with_adjacent_link_flag(link_hours, blocked_hours, "queue", ahead=True)


def attribute_delay_by_cause(
    readings: DataFrame, road_links: DataFrame, reports: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute each link's delay in seconds relative to free flow, by cause, assuming one vehicle per measured hour.

    Free flow is the 15th percentile of the link's hourly median travel times. Delay up to the time-of-week baseline,
    computed from dry, incident-free hours, is attributed to rush hours. Any excess is attributed to the most direct
    cause present in that hour, in priority order: an incident on the link, a downstream queue, rain, then `other`.
    The five components sum to `lost_s`; `main_cause` names the largest and is null if there was no delay.

    An open incident lasts until its link returns to its usual travel time, or otherwise until the end of the data.
    """
    link_hours = materialize(
        compute_hourly_travel_times(readings).join(
            road_links.drop("road_name"), "link_id", "left"
        )
    )
    incident_hours = materialize(
        _get_incident_hours(
            _close_recovered_incidents(
                get_latest_incident_reports(reports), link_hours
            ),
            link_hours,
        )
    )
    rain_flags = (
        build_forecast_intervals(forecasts)
        .groupBy(*DISTRICT_HOUR_KEYS)
        .agg((F.max_by("rain_mm", "known_from") > 0).alias("rain"))
    )
    link_hours = join_lookup(
        link_hours, materialize(rain_flags), DISTRICT_HOUR_KEYS, "left"
    ).join(incident_hours, LINK_HOUR_KEYS, "left")
    link_hours = _with_queue_flag(
        materialize(_with_baselines(link_hours.fillna(False))),
        incident_hours,
        road_links,
    )

    hourly_delays = link_hours.selectExpr(
        "link_id",
        "free_flow_s",
        "greatest(least(travel_time_s, usual_s) - free_flow_s, 0) AS recurring",
        "greatest(travel_time_s - usual_s, 0) AS excess",
        "CASE WHEN incident THEN 'incident' WHEN queue THEN 'queue' WHEN rain THEN 'rain' ELSE 'other' END AS cause",
    )
    totals = hourly_delays.groupBy("link_id").agg(
        F.count("*").alias("n_hours"),
        F.max("free_flow_s").alias("free_flow_s"),
        F.expr("sum(recurring + excess) AS lost_s"),
        F.sum("recurring").alias("rush_hour_s"),
        *(
            F.expr(f"sum(if(cause = '{cause}', excess, 0)) AS {cause}_s")
            for cause in CAUSES[1:]
        ),
    )
    cause_delays = [
        F.struct(F.round(f"{cause}_s", 6).alias("seconds"), F.lit(cause).alias("name"))
        for cause in CAUSES
    ]
    return totals.withColumn(
        "main_cause",
        F.when(F.round("lost_s", 6) > 0, F.greatest(*cause_delays)["name"]),
    )
