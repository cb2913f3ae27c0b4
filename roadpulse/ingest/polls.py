"""Parse raw API responses into readings and assign a rejection reason to each failed poll."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.payloads import with_payload_fields
from roadpulse.functions.text import parse_decimal, parse_integer
from roadpulse.sources.datasets import ensure_parallelism
from roadpulse.sources.tables import DailyTable

# Listed in evaluation order.
REJECT_REASONS = [
    "network_error",
    "malformed",
    "api_error",
    "bad_number",
    "invalid_travel_time",
]

POLL_REJECT_SCHEMA = (
    "poll_id bigint, link_id string, fetched_at double, reason string, api_message string, "
    "http_status int, payload string"
)
PROCESSED_POLL_SCHEMA = (
    "poll_id bigint, cycle_id bigint, fetched_at double, reason string"
)


def parse_poll_responses(responses: DataFrame) -> DataFrame:
    """Return one row per `poll_id` with `avg_speed` and `travel_time`, or a rejection `reason` and the raw `payload`.

    Missing numeric fields default to 0, while empty ones are invalid. Speed is not validated further. Payloads are
    parsed before deduplication, so only the payloads of rejected polls are shuffled.
    """
    parsed = with_payload_fields(ensure_parallelism(responses)).withColumns(
        {
            "avg_speed": parse_decimal(F.coalesce("speed_text", F.lit("0"))),
            "travel_time": parse_integer(F.coalesce("travel_time_text", F.lit("0"))),
        }
    )
    reason = F.expr("""
        CASE WHEN http_status IS NULL OR http_status >= 400 OR payload IS NULL THEN 'network_error'
             WHEN payload_fault IS NOT NULL THEN payload_fault
             WHEN avg_speed IS NULL OR travel_time IS NULL THEN 'bad_number'
             WHEN travel_time <= 0 THEN 'invalid_travel_time'
        END""")
    return (
        parsed.withColumn("reason", reason)
        .withColumn(
            "api_message", F.expr("if(reason = 'api_error', api_message, NULL)")
        )
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        .drop("payload_fault", "speed_text", "travel_time_text")
        .dropDuplicates(["poll_id"])
    )


def get_accepted_readings(poll_results: DataFrame) -> DataFrame:
    """Return one reading per accepted poll, with the requested link ID and the fetch time as its timestamp."""
    accepted = poll_results.where(F.col("reason").isNull())
    return accepted.select(
        "poll_id",
        "link_id",
        "avg_speed",
        "travel_time",
        F.col("fetched_at").alias("timestamp"),
    )


def get_rejected_polls(poll_results: DataFrame) -> DataFrame:
    return poll_results.where(F.col("reason").isNotNull())


def count_polls_by_cycle(
    poll_results: DataFrame,
    group_by: Sequence[Column | str] = ("cycle_id",),
    *extra_aggregates: Column
) -> DataFrame:
    """Count attempted and successful polls per polling cycle, with the first and last fetch times."""
    return poll_results.groupBy(*group_by).agg(
        F.count("*").alias("total_links"),
        F.count_if(F.col("reason").isNull()).alias("success_count"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        *extra_aggregates,
    )


def reject_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of rejected polls and their raw payloads."""
    return DailyTable(spark, path, POLL_REJECT_SCHEMA, ["poll_id"], time="fetched_at")


def processed_poll_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of processed polls, used to detect duplicates regardless of how late they arrive."""
    return DailyTable(
        spark, path, PROCESSED_POLL_SCHEMA, ["poll_id"], time="fetched_at"
    )
