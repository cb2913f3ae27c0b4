"""Data quality audits over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.ingest.messages import decode_messages
from roadpulse.ingest.polls import parse_poll_responses
from roadpulse.quality import delivery, feeds, sensors
from roadpulse.schemas import READING_COLUMNS
from roadpulse.scratch import materialize, scratch_path
from roadpulse.serving.readings import get_latest_timestamp
from roadpulse.sources.brokers import READINGS_TOPIC, open_topic_log
from roadpulse.sources.datasets import load


def link_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listed links with no recent readings, and stored links missing from the link list."""
    readings = load(spark, data_dir, "traffic_data")
    return delivery.audit_link_coverage(
        load(spark, data_dir, "link_list_lines"),
        readings,
        get_latest_timestamp(readings),
    )


def reading_cadence(
    spark: SparkSession, data_dir: str, fresh_for_s: float = delivery.FRESH_FOR_S
) -> DataFrame:
    """Report each link's reading intervals and the fraction of time it is fresh enough for the recent page."""
    return delivery.compute_cadence(load(spark, data_dir, "traffic_data"), fresh_for_s)


def poll_failure_streaks(
    spark: SparkSession, data_dir: str, min_polls: int = 3
) -> DataFrame:
    """Find runs of at least `min_polls` consecutive failed polls per link."""
    return delivery.find_failure_streaks(
        parse_poll_responses(load(spark, data_dir, "poll_responses")), min_polls
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and out-of-order readings per topic partition and hour."""
    return delivery.summarize_lag_by_hour(
        decode_messages(open_topic_log(spark, data_dir).read(READINGS_TOPIC))
    )


def topic_store_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the topic against the store, counting equal, different, lost and pending readings per link.

    Lost readings are written to the new directory `output` in the store's schema, ready to append.
    """
    decoded = decode_messages(open_topic_log(spark, data_dir).read(READINGS_TOPIC))
    reconciled = materialize(
        delivery.reconcile_messages(decoded, load(spark, data_dir, "traffic_data"))
    )
    reconciled.where("fate = 'lost'").select(READING_COLUMNS).write.parquet(
        output or scratch_path(spark, "lost-readings")
    )
    return delivery.count_statuses_per_link(reconciled)


def stuck_value_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 6, min_seconds: float = 1800
) -> DataFrame:
    """Detect stuck sensors: links that keep reporting the same values with new timestamps."""
    return sensors.find_stuck_runs(
        load(spark, data_dir, "traffic_data"), min_readings, min_seconds
    )


def implied_length_outliers(
    spark: SparkSession, data_dir: str, factor: float = 2
) -> DataFrame:
    """Find readings whose speed and travel time are inconsistent with each other."""
    return sensors.find_length_outliers(load(spark, data_dir, "traffic_data"), factor)


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic, for table design and schema drift detection."""
    return feeds.profile_schemas(load(spark, data_dir, "topic_messages"))
