"""Streaming aggregates that count each record exactly once, regardless of duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import HOUR, epoch_seconds, period_start
from roadpulse.functions.numbers import is_finite, is_positive
from roadpulse.ingest.messages import decode_messages, deduplicate_by_arrival
from roadpulse.ingest.polls import (
    REJECT_REASONS,
    parse_poll_responses,
    processed_poll_table,
)
from roadpulse.operators.joins import join_lookup
from roadpulse.operators.ranking import first_per_key
from roadpulse.schemas import READING_SCHEMA, READING_KEY
from roadpulse.scratch import materialize
from roadpulse.sources.store import ARRIVAL_FIELD
from roadpulse.sources.tables import (
    DailyTable,
    IncrementalAggregateTable,
    VersionedTable,
)
from roadpulse.streaming.jobs import Stage, StreamJob
from roadpulse.streaming.ledger import SpeedChangelog

STEP_S = 600
WINDOW_S = HOUR

_LINK_STATS_SCHEMA = "link_id string, avg_speed_mean double, count bigint"
_LINK_SUMS_SCHEMA = "link_id string, magnitude double, n bigint, total double"
_NULL_SPEED_MAGNITUDE = -1.0
_EXCLUDED_READING_SCHEMA = f"{READING_SCHEMA}, {ARRIVAL_FIELD}, reason string"
_LINK_WINDOW_KEY = ["link_id", "window_start"]
_WINDOW_SPEED_SCHEMA = "link_id string, window_start bigint, n_readings bigint, mean_speed double, min_speed double, n_entries bigint"
_OUTCOMES = ["accepted", *REJECT_REASONS]
_POLL_HEALTH_SCHEMA = ", ".join(
    [
        "window_start bigint",
        "n_polls bigint",
        *(f"n_{name} bigint" for name in _OUTCOMES),
        "success_rate double",
    ]
)


def _sum_speeds_by_magnitude(changelog_df: DataFrame) -> DataFrame:
    """Count and sum speeds per link and `magnitude`, retracting replaced values.

    Bucketing by magnitude lets an extreme or non-finite speed be retracted without corrupting the other sums.
    """
    signed_df = changelog_df.selectExpr(
        "link_id",
        "stack(2, 1, avg_speed, -int(replaces IS NOT NULL), replaces.avg_speed) AS (sign, speed)",
    ).where("sign != 0")
    speed, finite = F.col("speed"), is_finite("speed")
    magnitude = F.when(finite, F.floor(F.log10(F.abs(speed) + 1) / 3)).otherwise(speed)
    by_magnitude = signed_df.groupBy(
        "link_id",
        F.coalesce(magnitude, F.lit(_NULL_SPEED_MAGNITUDE)).alias("magnitude"),
    )
    total = F.coalesce(F.sum(F.when(finite, F.col("sign") * speed)), F.max(speed))
    return by_magnitude.agg(F.sum("sign").alias("n"), total.alias("total"))


class LinkStatistics(StreamJob):
    """Maintains mean speed and count per link with a streaming aggregation over a changelog of readings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._counted = SpeedChangelog(spark, f"{self.path}/readings")
        self._sums = VersionedTable(
            spark, f"{self.path}/sums", _LINK_SUMS_SCHEMA, ["link_id", "magnitude"]
        )
        self.table = VersionedTable(
            spark, f"{self.path}/statistics", _LINK_STATS_SCHEMA, ["link_id"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        self._counted.append(
            self._counted.entries_for(deduplicate_by_arrival(decode_messages(batch_df)))
        )

    def later_stages(self) -> list[Stage]:
        return [
            Stage(
                "statistics",
                _sum_speeds_by_magnitude(self._counted.stream()),
                self._publish,
                "update",
            )
        ]

    def _publish(self, sums_df: DataFrame) -> None:
        sums_df = materialize(sums_df)
        self._sums.upsert(sums_df)
        by_link = (
            self._sums.read()
            .join(sums_df, "link_id", "left_semi")
            .where("n > 0")
            .groupBy("link_id")
        )
        mean = F.expr(
            "sum(total) / sum(n) FILTER (WHERE total IS NOT NULL) AS avg_speed_mean"
        )
        self.table.upsert(by_link.agg(mean, F.sum("n").alias("count")))


class PollHealth(StreamJob):
    """Counts poll outcomes per ten-minute window with a streaming aggregation over a deduplicated poll table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._counted = processed_poll_table(spark, f"{self.path}/polls")
        self.table = VersionedTable(
            spark, f"{self.path}/health", _POLL_HEALTH_SCHEMA, ["window_start"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        self._counted.insert_absent(parse_poll_responses(batch_df))

    def later_stages(self) -> list[Stage]:
        outcome = F.coalesce("reason", F.lit("accepted"))
        health_df = (
            self._counted.stream()
            .groupBy(period_start("fetched_at", STEP_S).alias("window_start"))
            .agg(
                F.count("*").alias("n_polls"),
                *(F.count_if(outcome == name).alias(f"n_{name}") for name in _OUTCOMES),
            )
            .withColumn("success_rate", F.col("n_accepted") / F.col("n_polls"))
        )
        return [Stage("health", health_df, self.table.upsert, "update")]


def _aggregate_changed_windows(entries_df: DataFrame) -> DataFrame:
    """Aggregate `used` speeds per link and sliding window, keeping only windows with an `is_new` entry.

    Entries are pre-aggregated per slide interval, so only partial aggregates are exploded into overlapping windows.
    `n_entries` includes unused entries, so it increases whenever a window changes.
    """
    partials_df = entries_df.groupBy(
        "link_id", period_start("timestamp", STEP_S).alias("step_start")
    ).agg(
        F.count("*").alias("n_entries"),
        F.count("used").alias("n"),
        F.sum("used").alias("total"),
        F.min("used").alias("least"),
        F.bool_or("is_new").alias("is_new"),
    )
    return (
        partials_df.withColumn(
            "back", F.explode(F.lit(list(range(0, WINDOW_S, STEP_S))))
        )
        .groupBy("link_id", F.expr("step_start - back AS window_start"))
        .agg(
            F.sum("n").alias("n_readings"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_speed"),
            F.min("least").alias("min_speed"),
            F.sum("n_entries").alias("n_entries"),
            F.bool_or("is_new").alias("is_new"),
        )
        .where("is_new AND window_start IS NOT NULL")
    )


class SlidingSpeed(StreamJob):
    """Tracks link speeds in one-hour windows that slide every ten minutes. Each batch recomputes affected windows.

    Lateness is determined per message by comparing its broker append time with its event time. With a watermark,
    a single future-dated message would make all others late.
    """

    def __init__(self, spark: SparkSession, path: str, max_delay_s: float = 600):
        super().__init__(spark, path)
        is_late = (
            epoch_seconds("arrival.appended_at") - F.col("timestamp") > max_delay_s
        )
        self._reason = F.when(is_late, "late").when(
            period_start("timestamp", STEP_S).isNull(), "absurd_time"
        )
        self._seen = SpeedChangelog(spark, f"{self.path}/readings")
        self._aside = DailyTable(
            spark,
            f"{self.path}/late",
            _EXCLUDED_READING_SCHEMA,
            [*READING_KEY, "arrival"],
            "timestamp",
        )
        self.table = IncrementalAggregateTable(
            spark,
            f"{self.path}/windows",
            _WINDOW_SPEED_SCHEMA,
            _LINK_WINDOW_KEY,
            time="window_start",
            count="n_entries",
        )

    def windows(self, since: float | None = None) -> DataFrame:
        return self.table.read(since).where("n_readings > 0").drop("n_entries")

    def set_aside(self) -> DataFrame:
        """Return readings excluded from all windows. `reason` is `late` or `absurd_time` (timestamp out of range)."""
        return first_per_key(self._aside.read(), READING_KEY, "arrival").where(
            "reason IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame) -> None:
        new_df = self._seen.entries_for(
            deduplicate_by_arrival(decode_messages(batch_df))
        )
        stored_df = self._seen.around(new_df, WINDOW_S).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = stored_df.union(new_df.select(*self._seen.columns, F.lit(True)))
        replaced_df = combined_df.where("replaces IS NOT NULL").selectExpr(
            *READING_KEY, "replaces.arrival", "true AS is_void"
        )
        is_valid = (
            is_positive("avg_speed") & self._reason.isNull() & F.col("is_void").isNull()
        )
        entries_df = join_lookup(
            combined_df, replaced_df, [*READING_KEY, "arrival"], "left"
        )
        self.table.update(
            _aggregate_changed_windows(
                entries_df.withColumn("used", F.when(is_valid, F.col("avg_speed")))
            )
        )
        classified_df = new_df.withColumn("reason", self._reason)
        self._aside.insert_absent(
            classified_df.where("reason IS NOT NULL OR replaces IS NOT NULL")
        )
        # Append to the changelog last, so a batch interrupted before this point is reprocessed.
        self._seen.append(new_df)
