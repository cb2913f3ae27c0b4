"""Validation jobs over the tables in a data directory. Jobs write to `output` or to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.ingest.atomic import append_atomic_batches
from roadpulse.ingest.cameras import validate_cameras
from roadpulse.ingest.messages import (
    decode_messages,
    is_rejected,
    quarantine_table,
    validate_messages,
    filter_valid_keys,
    filter_to_time_ranges,
)
from roadpulse.ingest.polls import (
    get_accepted_readings,
    count_polls_by_cycle,
    parse_poll_responses,
    reject_table,
    get_rejected_polls,
)
from roadpulse.operators.constraints import with_row_ids
from roadpulse.schemas import READING_COLUMNS
from roadpulse.scratch import scratch_path
from roadpulse.sources.brokers import READINGS_TOPIC, open_topic_log
from roadpulse.sources.datasets import load
from roadpulse.sources.link_list import assign_poll_order
from roadpulse.sources.store import Store


def link_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the link list and return the links to poll with their polling order."""
    return assign_poll_order(load(spark, data_dir, "link_list_lines"))


def poll_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated reading for each accepted poll, including links missing from the link list."""
    return get_accepted_readings(
        parse_poll_responses(load(spark, data_dir, "poll_responses"))
    )


def poll_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return rejected polls with the rejection reason and the API message."""
    rejects = reject_table(spark, output or scratch_path(spark, "poll-rejects"))
    rejects.insert_absent(
        get_rejected_polls(
            parse_poll_responses(load(spark, data_dir, "poll_responses"))
        )
    )
    return rejects.read().select("poll_id", "link_id", "reason", "api_message")


def cycle_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links polled and the readings sent in each polling cycle."""
    return count_polls_by_cycle(
        parse_poll_responses(load(spark, data_dir, "poll_responses"))
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the readings topic. Malformed messages get null reading columns."""
    decoded = decode_messages(open_topic_log(spark, data_dir).read(READINGS_TOPIC))
    return decoded.select("msg_partition", "msg_offset", *READING_COLUMNS)


def message_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the messages that the store would reject and return them with their rejection reasons."""
    decoded = with_row_ids(
        decode_messages(open_topic_log(spark, data_dir).read(READINGS_TOPIC))
    )
    stored = filter_to_time_ranges(
        load(spark, data_dir, "traffic_data"), filter_valid_keys(decoded)
    )
    quarantine = quarantine_table(spark, output or scratch_path(spark, "quarantine"))
    quarantine.insert_absent(validate_messages(decoded, stored).where(is_rejected()))
    return quarantine.read().select(
        "msg_partition", "msg_offset", "link_id", "timestamp", "reason"
    )


def ingest_atomic_batches(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Append the readings topic to a copy of the store in atomic batches and return a summary of each batch."""
    output_dir = output or scratch_path(spark, "atomic")
    table = Store(spark, output_dir).traffic
    table.insert_absent(load(spark, data_dir, "traffic_data"))
    messages = open_topic_log(spark, data_dir).read(READINGS_TOPIC)
    return append_atomic_batches(
        messages,
        table,
        quarantine_table(spark, f"{output_dir}/refused_batches"),
        strict,
    )


def camera_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera rows that a load would reject, with their rejection reasons."""
    validated = validate_cameras(
        load(spark, data_dir, "cctv_load_rows"), load(spark, data_dir, "cctv_streams")
    )
    return validated.where("reason IS NOT NULL").select("row_no", "id", "reason")
