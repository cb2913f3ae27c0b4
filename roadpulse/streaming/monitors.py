"""Monitor the readings stream for congestion, data gaps and incidents. Late readings correct earlier output."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.analytics.series import JAM_BELOW_KMH
from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import period_index
from roadpulse.fusion.incidents import join_readings_near_starts
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.sequences import (
    with_next,
    with_previous,
    with_running_aggregates,
)
from roadpulse.schemas import READING_SCHEMA, READING_COLUMNS, READING_KEY, SPEED_SCHEMA
from roadpulse.scratch import materialize
from roadpulse.sources.store import LINK_SORT_ORDER
from roadpulse.sources.tables import DailyTable, VersionedTable
from roadpulse.streaming.jobs import StreamJob

CLEAR_THRESHOLD_KMH = 30
SILENCE_THRESHOLD_S = 1800
INCIDENT_START_TOLERANCE_S = 1800

# Maximum number of link IDs pushed down to the history scan. Links with the oldest readings in the batch go first.
_MAX_PUSHDOWN_LINKS = 100

_ALERT_SCHEMA = f"{SPEED_SCHEMA}, alert string, alert_no bigint, until double"
_ACTIVITY_SPAN_SCHEMA = "link_id string, first_at double, last_at double, until double"
_INCIDENT_START_SCHEMA = "incident_id bigint, link_id string, started_at bigint"
_INCIDENT_START_KEY = ["link_id", "started_at", "incident_id"]
_INCIDENT_READING_SCHEMA = f"incident_id bigint, {READING_SCHEMA}"
_INCIDENT_READING_KEY = ["incident_id", *READING_KEY]


def _get_affected_links(batch_df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return each link's earliest timestamp in the batch (`since`), plus the earliest of those rows as a list."""
    links_df = materialize(
        batch_df.groupBy("link_id").agg(F.min("timestamp").alias("since"))
    )
    return links_df, links_df.orderBy("since", "link_id").take(_MAX_PUSHDOWN_LINKS + 1)


def _read_affected_rows(
    table: VersionedTable, links_df: DataFrame, min_timestamp: float
) -> DataFrame:
    """Read the rows a batch can change: those for its links where `until` is null or at least the link's `since`.

    A link with no late readings yields one row, regardless of the length of its history.
    """
    recent_df = table.read().where(
        F.col("until").isNull() | (F.col("until") >= min_timestamp)
    )
    return materialize(
        join_lookup(recent_df, links_df, ["link_id"]).where(
            "until IS NULL OR until >= since"
        )
    )


class CongestionAlerts(StreamJob):
    """Raises an alert when a link's speed drops below `jam_threshold` and clears it at or above `clear_threshold`.

    This hysteresis prevents flapping. Speeds between the thresholds never change the state and are not stored.
    Each batch replays its links from their earliest new reading, starting from the state of the preceding alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        jam_threshold: float = JAM_BELOW_KMH,
        clear_threshold: float = CLEAR_THRESHOLD_KMH,
    ):
        if clear_threshold < jam_threshold:
            raise ValueError("clear_from must not be below jam_below")
        super().__init__(spark, path)
        self._is_slow = F.col("avg_speed") < jam_threshold
        self._is_fast = F.col("avg_speed") >= clear_threshold
        self._decisive = DailyTable(
            spark,
            f"{self.path}/readings",
            SPEED_SCHEMA,
            READING_KEY,
            "timestamp",
            order=LINK_SORT_ORDER,
        )
        self.table = VersionedTable(
            spark, f"{self.path}/alerts", _ALERT_SCHEMA, READING_KEY, order=["until"]
        )

    def alerts(self) -> DataFrame:
        return self.table.read().drop("until")

    def apply(self, batch_df: DataFrame) -> None:
        readings_df = filter_valid_speeds(batch_df).where(self._is_slow | self._is_fast)
        links_df, earliest_links = _get_affected_links(readings_df)
        if not earliest_links:
            return
        self._decisive.insert_absent(readings_df)

        affected_df = _read_affected_rows(self.table, links_df, earliest_links[0].since)
        prior_alerts_df = affected_df.where("timestamp < since").drop("since", "until")
        initial_state_df = links_df.join(prior_alerts_df, "link_id", "left").selectExpr(
            "link_id",
            "since",
            "alert <=> 'raised' AS jammed_before",
            "coalesce(alert_no, 0) AS raised_before",
        )
        replay_df = join_lookup(
            self._history(earliest_links), materialize(initial_state_df), ["link_id"]
        ).where("timestamp >= since")
        alerts_df = materialize(prior_alerts_df.unionByName(self._alerts(replay_df)))
        self.table.revise(
            affected_df,
            materialize(
                with_next(alerts_df, "link_id", "timestamp", until="timestamp")
            ),
        )

    def _history(self, earliest_links: list[Row]) -> DataFrame:
        """Load the readings to replay. Late link IDs are pushed down so the scan skips other links' older data."""
        predicate = F.col("link_id").isin(
            [row.link_id for row in earliest_links[:_MAX_PUSHDOWN_LINKS]]
        )
        if len(earliest_links) > _MAX_PUSHDOWN_LINKS:
            predicate |= F.col("timestamp") >= earliest_links[-1].since
        return self._decisive.since(earliest_links[0].since).where(predicate)

    def _alerts(self, replay_df: DataFrame) -> DataFrame:
        states_df = with_previous(
            replay_df.withColumn("jammed", self._is_slow),
            "link_id",
            "timestamp",
            was="jammed",
        )
        transitions_df = materialize(
            states_df.where("jammed != coalesce(was, jammed_before)")
        )
        numbered_df = with_running_aggregates(
            transitions_df,
            ["link_id"],
            "timestamp",
            {"raised": (F.sum, F.col("jammed").cast("int"))},
        )
        return numbered_df.selectExpr(
            "link_id",
            "timestamp",
            "avg_speed",
            "if(jammed, 'raised', 'cleared') AS alert",
            "raised_before + raised AS alert_no",
        )


class SilentLinks(StreamJob):
    """Reports every gap longer than `silent_after_s` in a link's readings, including ongoing gaps.

    The table stores each link's continuous activity spans, each with the end time of the following gap. Merging is
    order-independent, so a late reading that fills a gap removes it. Batches are pre-aggregated to one span per link
    and `silent_after_s` period, so window functions see at most one row per period, regardless of reading volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        silent_after_s: float = SILENCE_THRESHOLD_S,
    ):
        if silent_after_s <= 0:
            raise ValueError("silent_after_s must be above 0")
        super().__init__(spark, path)
        self._gap = silent_after_s
        self.table = VersionedTable(
            spark,
            f"{self.path}/silences",
            _ACTIVITY_SPAN_SCHEMA,
            ["link_id", "first_at"],
            order=["until"],
        )

    def silences(self) -> DataFrame:
        """Return the gaps. Ongoing gaps are measured at read time, so no rows need rewriting as time advances."""
        spans_df = self.table.read()
        max_event_time = spans_df.where("until IS NULL").agg(F.max("last_at")).scalar()
        gaps_df = spans_df.selectExpr(
            "link_id", "last_at AS silent_from", "until AS resumed_at"
        )
        durations_df = gaps_df.withColumn(
            "silent_s", F.coalesce("resumed_at", max_event_time) - F.col("silent_from")
        )
        return durations_df.where(F.col("silent_s") > self._gap)

    def apply(self, batch_df: DataFrame) -> None:
        by_period = batch_df.groupBy(
            "link_id", period_index("timestamp", self._gap).alias("period")
        )
        new_spans_df = materialize(
            by_period.agg(
                F.min("timestamp").alias("timestamp"),
                F.max("timestamp").alias("last_at"),
            )
        )
        links_df, earliest_links = _get_affected_links(new_spans_df)
        if not earliest_links:
            return
        affected_df = _read_affected_rows(self.table, links_df, earliest_links[0].since)
        spans_df = self._merged(
            affected_df.select("link_id", "first_at", "last_at").union(
                new_spans_df.drop("period")
            )
        )
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("link_id").orderBy("first_at")
        )
        self.table.revise(
            affected_df, materialize(spans_df.withColumn("until", resumed_at))
        )

    def _merged(self, spans_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("link_id").orderBy("first_at", "last_at")
        active_until = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spans_df.withColumn(
                "after_gap", F.col("first_at") - active_until > self._gap
            )
            .withColumn("span_no", F.count_if("after_gap").over(window_spec))
            .groupBy("link_id", "span_no")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )


class IncidentReadings(StreamJob):
    """Stream-stream join of reported incident starts with readings on the same link within `tolerance_s` seconds.

    Either side can arrive first, with unbounded delay. Each side's history is stored in a day-partitioned table,
    and each batch is joined against only the relevant time range of the other side's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance_s: int = INCIDENT_START_TOLERANCE_S,
    ):
        super().__init__(spark, path)
        self._within_s = tolerance_s
        self._starts = DailyTable(
            spark,
            f"{self.path}/starts",
            _INCIDENT_START_SCHEMA,
            _INCIDENT_START_KEY,
            "started_at",
        )
        self._readings = DailyTable(
            spark, f"{self.path}/readings", READING_SCHEMA, READING_KEY, "timestamp"
        )
        self.table = DailyTable(
            spark,
            f"{self.path}/matches",
            _INCIDENT_READING_SCHEMA,
            _INCIDENT_READING_KEY,
            "timestamp",
        )

    @staticmethod
    def both_streams(reports_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        """Union both sources into the job's input stream, so they share one query and one checkpoint."""
        return (
            reports_df.select(_INCIDENT_START_KEY)
            .dropna()
            .unionByName(readings_df, allowMissingColumns=True)
        )

    def apply(self, batch_df: DataFrame) -> None:
        starts_df = (
            batch_df.where("incident_id IS NOT NULL")
            .select(_INCIDENT_START_KEY)
            .distinct()
        )
        readings_df = batch_df.where("incident_id IS NULL").select(READING_COLUMNS)
        stored_readings_df = self._readings.around(
            starts_df.selectExpr("started_at AS timestamp"), self._within_s
        )
        self._starts.insert_absent(starts_df)
        self._readings.insert_absent(readings_df)
        all_starts_df = self._starts.around(
            readings_df.selectExpr("timestamp AS started_at"), self._within_s
        )

        new_reading_matches_df = join_readings_near_starts(
            all_starts_df, readings_df, self._within_s
        )
        new_start_matches_df = join_readings_near_starts(
            starts_df, stored_readings_df, self._within_s
        )
        self.table.insert_absent(
            new_reading_matches_df.union(new_start_matches_df).distinct()
        )
