"""Decode topic messages and validate them against the store's not-null, length and key constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numbers import is_finite
from roadpulse.functions.wire import with_decoded_reading
from roadpulse.operators.constraints import REDELIVERED, with_rejection_reason
from roadpulse.operators.ranking import first_per_key
from roadpulse.operators.spans import find_covering_spans, within
from roadpulse.schemas import (
    MAX_LINK_ID_LENGTH,
    MESSAGE,
    MESSAGE_KEY,
    READING_COLUMNS,
    READING_KEY,
)
from roadpulse.sources.datasets import ensure_parallelism
from roadpulse.sources.tables import DailyTable


class BatchRejectedError(ValueError):
    """Raised when a message violates a store constraint in a strict load. No readings from its batch are written."""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded reading columns. Malformed messages are kept, with nulls in those columns."""
    return with_decoded_reading(ensure_parallelism(messages, *MESSAGE_KEY))


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add `arrival`, a sort key that orders a topic's messages across partitions."""
    return messages.withColumn(
        "arrival", F.struct("appended_at", "msg_partition", "msg_offset")
    )


def _key_reject_reason() -> Column:
    is_key_missing = (
        F.col("link_id").isNull()
        | F.col("timestamp").isNull()
        | ~is_finite("timestamp")
    )
    return F.when(is_key_missing, "null_key").when(
        F.length("link_id") > MAX_LINK_ID_LENGTH, "too_long"
    )


def filter_valid_keys(decoded: DataFrame) -> DataFrame:
    """Return the rows with a valid key. Speed and travel time are not validated."""
    return decoded.where(_key_reject_reason().isNull())


def deduplicate_by_arrival(decoded: DataFrame) -> DataFrame:
    """Return the first reading to arrive for each valid key, including its `arrival` column."""
    readings = with_arrival_order(filter_valid_keys(decoded)).select(
        *READING_COLUMNS, "arrival"
    )
    return first_per_key(readings, READING_KEY, "arrival")


def filter_to_time_ranges(readings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter `readings` to the time ranges covered by `incoming`, to avoid scanning the full history."""
    return readings.where(
        within(F.col("timestamp"), find_covering_spans(incoming, F.col("timestamp")))
    )


def with_inferred_arrival_order(existing: DataFrame, decoded: DataFrame) -> DataFrame:
    """Infer `arrival` for a table that does not store it, using each key's first message if the values match.

    This lets a redelivered batch identify the rows it already wrote. A null stored speed matches a non-finite one,
    because some databases store non-finite values as null.
    """
    first_arrivals = deduplicate_by_arrival(decoded).select(
        *READING_KEY, F.struct("*").alias("sent")
    )
    speed_matches = F.expr("sent.avg_speed <=> avg_speed") | (
        F.isnull("avg_speed") & ~is_finite("sent.avg_speed")
    )
    values_match = speed_matches & F.expr("sent.travel_time <=> travel_time")
    return existing.join(first_arrivals, READING_KEY).select(
        *existing.columns, F.when(values_match, F.col("sent.arrival")).alias("arrival")
    )


def validate_messages(decoded: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a `reason` column, which is null for rows to insert.

    The possible reasons are `null_key`, `too_long`, `redelivered`, `already_stored` and `duplicate_key`.
    """
    return with_rejection_reason(
        with_arrival_order(decoded),
        existing,
        READING_KEY,
        "arrival",
        _key_reject_reason(),
        "duplicate_key",
    )


def is_rejected() -> Column:
    """Check whether a message was rejected. Redeliveries are excluded because the same message was already stored."""
    return F.col("reason").isNotNull() & (F.col("reason") != REDELIVERED)


def quarantine_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of quarantined messages, with their partition, offset, raw value and rejection reason."""
    schema = f"{MESSAGE}, link_id string, timestamp double, reason string"
    return DailyTable(spark, path, schema, MESSAGE_KEY, time="appended_at")
