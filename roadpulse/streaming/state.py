"""Tables that hold the current state of each link or incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.fusion.incidents import get_latest_incident_reports
from roadpulse.ingest.messages import (
    decode_messages,
    filter_valid_keys,
    with_arrival_order,
)
from roadpulse.operators.ranking import first_per_key
from roadpulse.schemas import READING_SCHEMA, READING_COLUMNS
from roadpulse.serving.readings import get_latest_per_link
from roadpulse.sources.store import ARRIVAL_FIELD
from roadpulse.sources.tables import VersionedTable
from roadpulse.streaming.jobs import StreamJob

_INCIDENT_STATE_SCHEMA = (
    "incident_id bigint, report_id bigint, link_id string, kind string, "
    "started_at bigint, ended_at bigint, note string, is_open boolean"
)


class LatestReadings(StreamJob):
    """Upsert the latest reading per link. On timestamp ties, prefer the stored row, then the earliest arrival."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = VersionedTable(
            spark,
            f"{self.path}/latest",
            f"{READING_SCHEMA}, {ARRIVAL_FIELD}",
            ["link_id"],
        )

    def readings(self) -> DataFrame:
        return self.table.read().select(READING_COLUMNS)

    def start_from(self, readings: DataFrame) -> None:
        self.table.upsert_newer(
            get_latest_per_link(readings).withColumn("arrival", F.lit(None)),
            "timestamp",
        )

    def apply(self, batch: DataFrame) -> None:
        readings = with_arrival_order(filter_valid_keys(decode_messages(batch))).select(
            *READING_COLUMNS, "arrival"
        )
        latest_readings = first_per_key(
            readings, ["link_id"], F.struct(-F.col("timestamp"), "arrival")
        )
        self.table.upsert_newer(latest_readings, "timestamp", first_by="arrival")


class IncidentStates(StreamJob):
    """Upsert the latest report per incident, handling late and duplicate reports."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = VersionedTable(
            spark, f"{self.path}/incidents", _INCIDENT_STATE_SCHEMA, ["incident_id"]
        )

    def apply(self, batch: DataFrame) -> None:
        self.table.upsert_newer(
            get_latest_incident_reports(batch).withColumn(
                "is_open", F.isnull("ended_at")
            ),
            "report_id",
        )
