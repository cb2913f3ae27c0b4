"""Track the earliest-arriving message per key, even when batches deliver messages out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.ranking import first_per_key
from roadpulse.schemas import READING_KEY, SPEED_SCHEMA
from roadpulse.scratch import materialize
from roadpulse.sources.store import ARRIVAL_FIELD
from roadpulse.sources.tables import DailyTable

_REPLACED_READING_TYPE = f"struct<avg_speed double, {ARRIVAL_FIELD}>"


class SpeedChangelog(DailyTable):
    """Changelog of processed speeds. An earlier arrival appends a row with the superseded reading in `replaces`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{SPEED_SCHEMA}, {ARRIVAL_FIELD}, replaces {_REPLACED_READING_TYPE}",
            READING_KEY,
            "timestamp",
        )

    def entries_for(self, readings_df: DataFrame) -> DataFrame:
        """Return readings that are new or arrived before the stored one, adding `replaces`. Keys must be unique."""
        readings_df = materialize(readings_df)
        if self.is_empty():
            return readings_df.withColumn(
                "replaces", F.lit(None).cast(_REPLACED_READING_TYPE)
            )
        stored_df = first_per_key(self.matching(readings_df), READING_KEY, "arrival")
        stored_df = stored_df.select(
            *READING_KEY, F.struct("avg_speed", "arrival").alias("replaces")
        )
        joined_df = readings_df.join(stored_df, READING_KEY, "left")
        return materialize(
            joined_df.where("replaces IS NULL OR arrival < replaces.arrival")
        )
