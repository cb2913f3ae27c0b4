"""Streaming jobs that ingest broker topics into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import epoch_seconds, utc_day
from roadpulse.functions.wire import is_json_object
from roadpulse.ingest import messages
from roadpulse.operators.constraints import with_row_ids
from roadpulse.schemas import MESSAGE, MESSAGE_KEY
from roadpulse.scratch import materialize
from roadpulse.sources.brokers import READINGS_TOPIC, Broker
from roadpulse.sources.database import DatabaseTable
from roadpulse.sources.datasets import ensure_parallelism
from roadpulse.sources.store import ReadingTable, open_feed_tables
from roadpulse.sources.tables import DailyTable, VersionedTable
from roadpulse.streaming.jobs import Stage, StreamJob


class Processor(StreamJob):
    """Writes the first message per key to `table` (Parquet or database) and quarantines the rest.

    The source is a broker rather than a streaming DataFrame. Stored rows are never overwritten, so messages must be
    processed in arrival order, but a rate-limited batch can run ahead in one partition. Such a batch is first
    backfilled with unread messages up to its latest arrival; their later delivery by the stream is a no-op.

    With `strict`, an invalid message fails the stream instead, before any of its batch is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: ReadingTable | DatabaseTable,
        strict: bool = False,
    ):
        super().__init__(spark, path)
        self.table = table
        self.quarantine = messages.quarantine_table(spark, f"{self.path}/quarantine")
        self._completed = VersionedTable(
            spark, f"{self.path}/completed", "place array<bigint>", []
        )
        self._strict = strict
        table.create()

    def first_stage(self, source: Broker) -> Stage:
        process_batch = (
            partial(self._apply_completed, source) if source.is_paced else self.apply
        )
        return Stage("input", source.stream(READINGS_TOPIC), process_batch)

    def _apply_completed(self, broker: Broker, batch_df: DataFrame) -> None:
        position = F.array(F.unix_micros("appended_at"), "msg_partition", "msg_offset")
        committed_pos = self._completed.read().agg(F.max("place")).first()[0]
        end_pos = batch_df.agg(F.max(position)).first()[0]
        if end_pos is None or (committed_pos and end_pos <= committed_pos):
            self.apply(batch_df)
            return
        retained_df = broker.held_between(
            READINGS_TOPIC, committed_pos and committed_pos[0], end_pos[0]
        ).where(position <= F.lit(end_pos))
        # Anti-join on positions first, so payloads are fetched only for unread messages.
        unread_keys_df = materialize(
            retained_df.select(MESSAGE_KEY).join(batch_df, MESSAGE_KEY, "left_anti")
        )
        if not unread_keys_df.isEmpty():
            batch_df = batch_df.unionByName(
                materialize(retained_df.join(unread_keys_df, MESSAGE_KEY, "left_semi"))
            )
        self.apply(batch_df)
        self._completed.replace(
            self.spark.range(0, 1, numPartitions=1).select(
                F.lit(end_pos).alias("place")
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        decoded_df = with_row_ids(messages.decode_messages(batch_df))
        options = {"or_more": True} if isinstance(self.table, ReadingTable) else {}
        stored_df = self.table.matching(
            messages.filter_valid_keys(decoded_df), **options
        )
        if "arrival" not in stored_df.columns:
            stored_df = messages.with_inferred_arrival_order(stored_df, decoded_df)
        validated_df = messages.validate_messages(decoded_df, stored_df)
        rejected_df = validated_df.where(messages.is_rejected())
        if self._strict and (bad_row := rejected_df.first()):
            raise messages.BatchRejectedError(
                f"{bad_row.reason} in partition {bad_row.msg_partition} at offset {bad_row.msg_offset}"
            )
        self.quarantine.insert_absent(rejected_df)
        self.table.append(validated_df.where(F.col("reason").isNull()))


class FeedRouter(StreamJob):
    """Routes JSON objects to one table per topic, `feeds/table=<topic>`, and quarantines all other messages."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.feeds = open_feed_tables(spark, self.path)
        self.quarantine = DailyTable(
            spark, f"{self.path}/quarantine", MESSAGE, MESSAGE_KEY, "appended_at"
        )

    def apply(self, batch_df: DataFrame) -> None:
        text = F.col("value").cast("string")
        validated_df = materialize(
            ensure_parallelism(batch_df, *MESSAGE_KEY).withColumn(
                "readable", is_json_object(text)
            )
        )
        self.feeds.insert_absent(
            validated_df.where("readable").withColumn("text", text)
        )
        self.quarantine.insert_absent(validated_df.where("NOT readable"))

    def daily_counts(self) -> DataFrame:
        """Count stored and quarantined messages per topic and day."""
        stored_df = self.feeds.read().selectExpr(
            "topic", "appended_at", "true AS stored"
        )
        quarantined_df = self.quarantine.read().selectExpr(
            "topic", "appended_at", "false AS stored"
        )
        by_day = stored_df.union(quarantined_df).groupBy(
            "topic", utc_day(epoch_seconds("appended_at")).alias("day")
        )
        return by_day.agg(
            F.expr("count_if(stored) AS n_stored"),
            F.expr("count_if(NOT stored) AS n_quarantined"),
        )
