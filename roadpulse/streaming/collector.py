"""Collector job that converts landed poll responses into messages on the readings topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import HOUR, hour_start
from roadpulse.functions.wire import encode_reading
from roadpulse.ingest import polls
from roadpulse.operators.joins import join_lookup
from roadpulse.scratch import materialize
from roadpulse.sources.brokers import READINGS_TOPIC, Broker
from roadpulse.sources.link_list import parse_link_ids, read_lines
from roadpulse.sources.tables import IncrementalAggregateTable
from roadpulse.streaming.jobs import StreamJob

# Cycle counts are stored per hour, so a batch recomputes only the affected hours.
_CYCLE_HOUR_KEY = ["cycle_id", "hour_start"]
_CYCLE_COUNTS_SCHEMA = (
    "cycle_id bigint, hour_start bigint, total_links bigint, success_count bigint, "
    "first_fetch double, last_fetch double"
)


class Collector(StreamJob):
    """Publishes a reading for each accepted poll of a listed link, and records rejected polls and cycle counts."""

    def __init__(
        self, spark: SparkSession, path: str, link_list_path: str, broker: Broker
    ):
        super().__init__(spark, path)
        self._listed = parse_link_ids(read_lines(spark, link_list_path)).distinct()
        self._broker = broker
        self._handled = polls.processed_poll_table(spark, f"{self.path}/polls")
        self._cycle_hours = IncrementalAggregateTable(
            spark,
            f"{self.path}/cycles",
            _CYCLE_COUNTS_SCHEMA,
            _CYCLE_HOUR_KEY,
            time="hour_start",
            count="total_links",
        )
        self.rejects = polls.reject_table(spark, f"{self.path}/rejects")

    def apply(self, batch_df: DataFrame) -> None:
        outcomes_df = materialize(self.outcomes(batch_df))
        new_df = self._handled.absent(outcomes_df)
        messages_df = polls.get_accepted_readings(new_df).select(
            encode_reading().alias("value"),
            F.col("timestamp").alias("sent_at"),
            F.col("poll_id").alias("sequence"),
        )
        self._broker.publish(READINGS_TOPIC, messages_df)
        self.rejects.insert_absent(polls.get_rejected_polls(new_df))

        stored_df = self._handled.around(new_df, HOUR).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = stored_df.union(
            new_df.select(*self._handled.columns, F.lit(True))
        )
        group_cols = ["cycle_id", hour_start("fetched_at").alias("hour_start")]
        counts_df = polls.count_polls_by_cycle(
            combined_df, group_cols, F.bool_or("is_new").alias("is_new")
        )
        self._cycle_hours.update(counts_df.where("is_new"))
        # Mark polls as processed only after publishing or rejecting them, so an interruption cannot lose any.
        self._handled.append(new_df)

    def outcomes(self, responses_df: DataFrame) -> DataFrame:
        """Return poll outcomes for listed links. Other links are filtered out before payloads are parsed."""
        return polls.parse_poll_responses(
            join_lookup(responses_df, self._listed, ["link_id"], "left_semi")
        )

    def cycles(self) -> DataFrame:
        """Return the number of polls attempted and readings published so far in each cycle."""
        by_cycle = self._cycle_hours.read().groupBy("cycle_id")
        return by_cycle.agg(
            F.sum("total_links").alias("total_links"),
            F.sum("success_count").alias("success_count"),
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
        )
