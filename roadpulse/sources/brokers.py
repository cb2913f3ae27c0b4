"""Message brokers backed by Kafka or by a Parquet directory that emulates it. Both return the `MESSAGE` schema."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import MESSAGE, MESSAGE_KEY
from roadpulse.sources.datasets import stream_files, table_path
from roadpulse.sources.tables import DailyTable

READINGS_TOPIC = "realtime-traffic"
KAFKA_SCHEME = "kafka://"
KAFKA_REQUEST_TIMEOUT_MS = 15000
# A Kafka partition with a larger backlog than this is split across multiple tasks.
KAFKA_MESSAGES_PER_TASK = 1_000_000


class Broker(Protocol):
    # Whether `stream` is rate limited, so a micro-batch may not consume all available messages.
    is_paced: bool

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the currently retained messages of one topic, or of all topics."""

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream the messages of one topic, or of all topics, starting from the earliest."""

    def held_between(self, topic: str, since: int | None, until: int) -> DataFrame:
        """Read retained messages appended from `since` to `until` (epoch microseconds). May return a superset."""

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Publish each row's `value` without a key. `sent_at` (epoch seconds) and `sequence` identify the message."""


class FolderBroker:
    """Parquet-backed broker. Publishing is idempotent, as `sent_at` and `sequence` determine a message's position."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self._log = DailyTable(spark, path, MESSAGE, MESSAGE_KEY, time="appended_at")
        self._files_per_batch = files_per_batch
        self.is_paced = bool(files_per_batch)

    def create(self) -> None:
        self._log.create()

    def read(self, topic: str | None = None) -> DataFrame:
        reader = self._log.spark.read.schema(MESSAGE).option(
            "recursiveFileLookup", True
        )
        return _filter_by_topic(reader.parquet(self._log.path), topic)

    def stream(self, topic: str | None = None) -> DataFrame:
        return _filter_by_topic(
            stream_files(
                self._log.spark, self._log.path, MESSAGE, self._files_per_batch
            ),
            topic,
        )

    def held_between(self, topic: str, since: int | None, until: int) -> DataFrame:
        messages = self.read(topic).where(
            F.col("appended_at") <= F.timestamp_micros(F.lit(until))
        )
        return (
            messages
            if since is None
            else messages.where(
                F.col("appended_at") >= F.timestamp_micros(F.lit(since))
            )
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        sent_micros = F.coalesce((F.col("sent_at") * 1e6).try_cast("bigint"), F.lit(0))
        self._log.insert_absent(
            messages.select(
                F.col("sequence").alias("msg_offset"),
                F.lit(topic).alias("topic"),
                F.lit(0).cast("bigint").alias("msg_partition"),
                "value",
                F.timestamp_micros(sent_micros).alias("appended_at"),
            )
        )


class KafkaBroker:
    """Kafka-backed broker; requires Spark's connector. Delivery is at-least-once; the store deduplicates by key."""

    def __init__(
        self, spark: SparkSession, servers: str, messages_per_batch: int | None = None
    ):
        self._spark = spark
        self._connection = {
            "kafka.bootstrap.servers": servers,
            "kafka.request.timeout.ms": KAFKA_REQUEST_TIMEOUT_MS,
        }
        self._pacing = (
            {"maxOffsetsPerTrigger": messages_per_batch} if messages_per_batch else {}
        )
        self.is_paced = bool(messages_per_batch)

    def source_options(self, topic: str | None) -> dict[str, object]:
        subscription = {"subscribe": topic} if topic else {"subscribePattern": "[^_].*"}
        read_options = {
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": KAFKA_MESSAGES_PER_TASK,
        }
        return self._connection | subscription | read_options

    def read(self, topic: str | None = None) -> DataFrame:
        return from_kafka_records(
            self._spark.read.format("kafka")
            .options(**self.source_options(topic))
            .load()
        )

    def stream(self, topic: str | None = None) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(
            **self.source_options(topic), **self._pacing
        )
        return from_kafka_records(reader.load())

    def held_between(self, topic: str, since: int | None, until: int) -> DataFrame:
        bounds = {"endingTimestamp": until // 1000 + 1}
        if since is not None:
            bounds |= {
                "startingTimestamp": since // 1000,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        reader = self._spark.read.format("kafka").options(
            **self.source_options(topic), **bounds
        )
        return from_kafka_records(reader.load())

    def publish(self, topic: str, messages: DataFrame) -> None:
        messages.select("value").write.format("kafka").options(
            **self._connection, topic=topic
        ).save()


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.where(F.col("topic") == topic)


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        "value",
        F.col("timestamp").alias("appended_at"),
    )


def open_broker(
    spark: SparkSession, location: str, batch_size: int | None = None
) -> Broker:
    """Open `kafka://host:port[,host:port]` or a directory. `batch_size` counts messages or files respectively."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, location.removeprefix(KAFKA_SCHEME), batch_size)
    return FolderBroker(spark, location, batch_size)


def open_topic_log(spark: SparkSession, data_dir: str) -> FolderBroker:
    """Open the `topic_messages` table in `data_dir` as a broker for reading."""
    return FolderBroker(spark, table_path(data_dir, "topic_messages"))
