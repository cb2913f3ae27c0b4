"""The store: the reading, camera and fused dashboard tables under one root directory.

It uses the standard data directory layout, so any job that reads the reading or camera table can run on it directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import (
    CAMERA_SCHEMA,
    FUSED_LINK_SCHEMA,
    MESSAGE_KEY,
    READING_SCHEMA,
    READING_KEY,
)
from roadpulse.sources.datasets import table_path
from roadpulse.sources.tables import AppendTable, DailyTable, VersionedTable

ARRIVAL_FIELD = (
    "arrival struct<appended_at: timestamp, msg_partition: bigint, msg_offset: bigint>"
)
LINK_SORT_ORDER = ("link_id", "timestamp")


class ReadingTable(DailyTable):
    """Readings keyed by link and timestamp.

    `arrival` is the topic position of the reading's source message, or null if it was ingested another way. It
    distinguishes a redelivered message from a different message with the same key.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{READING_SCHEMA}, {ARRIVAL_FIELD}",
            READING_KEY,
            time="timestamp",
            order=LINK_SORT_ORDER,
        )

    def readings(self) -> DataFrame:
        return self.read().drop("arrival")

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(
            df if "arrival" in df.columns else df.withColumn("arrival", F.lit(None))
        )


def open_feed_tables(spark: SparkSession, path: str) -> DailyTable:
    """Open the feed tables, which store each topic's JSON objects at `<path>/feeds/table=<topic>`."""
    schema = "topic string, msg_partition bigint, msg_offset bigint, appended_at timestamp, text string"
    return DailyTable(
        spark, f"{path}/feeds", schema, MESSAGE_KEY, "appended_at", split_by="topic"
    )


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.traffic = ReadingTable(spark, table_path(path, "traffic_data"))
        self.cameras = AppendTable(
            spark, table_path(path, "cctv_streams"), CAMERA_SCHEMA, ["id"]
        )
        self.dashboard = VersionedTable(
            spark, f"{self.path}/dashboard", FUSED_LINK_SCHEMA, ["link_id"]
        )

    def create(self) -> None:
        """Create the tables if they do not exist. Existing data is preserved."""
        self.traffic.create()
        self.cameras.create()
