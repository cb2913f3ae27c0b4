"""Run the multi-step jobs on the tables in a data directory, writing to `output` or a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.wire import with_decoded_reading
from roadpulse.ingest.repair import repair_quarantine
from roadpulse.plans import system
from roadpulse.schemas import (
    CAMERA_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
    PUBLISHED_READING_SCHEMA,
)
from roadpulse.scratch import scratch_path
from roadpulse.sources.brokers import READINGS_TOPIC, open_broker, open_topic_log
from roadpulse.sources.datasets import load, table_path, ensure_parallelism
from roadpulse.sources.link_list import write_lines
from roadpulse.sources.store import Store


def _copy_store(spark: SparkSession, data_dir: str, output: str | None = None) -> Store:
    store = Store(spark, output or scratch_path(spark, "store"))
    store.traffic.insert_absent(load(spark, data_dir, "traffic_data"))
    return store


def _export_link_list(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "link-list")
    write_lines(load(spark, data_dir, "link_list_lines"), path)
    return path


def collect_and_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the poll responses for listed links to the readings topic as JSON, and return the decoded messages."""
    output_dir = output or scratch_path(spark, "collector")
    broker = open_broker(spark, f"{output_dir}/topic")
    system.collect(
        spark,
        _export_link_list(spark, data_dir),
        table_path(data_dir, "poll_responses"),
        broker,
        output_dir,
    )
    return with_decoded_reading(
        broker.read(READINGS_TOPIC), PUBLISHED_READING_SCHEMA
    ).select(READING_COLUMNS)


def end_to_end_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on a copy of the store: publish responses, ingest the topic and compute statistics."""
    store = _copy_store(spark, data_dir, output)
    responses_path = table_path(data_dir, "poll_responses")
    return system.run_system(
        spark,
        store.path,
        _export_link_list(spark, data_dir),
        responses_path,
        open_topic_log(spark, data_dir),
    )


def feeds_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream each feed into its own table, combine the tables with a copy of the store, and serve the link requests."""
    return system.run_dashboard(
        open_topic_log(spark, data_dir), _copy_store(spark, data_dir, output), data_dir
    )


def quarantine_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic into a copy of the store, then recover readings from messages with an unparseable key."""
    store = _copy_store(spark, data_dir, output)
    processor = system.ingest(
        spark, open_topic_log(spark, data_dir), store.traffic, f"{store.path}/processor"
    )
    outcomes = repair_quarantine(store.traffic, processor.quarantine)
    return outcomes.read().select(
        "msg_partition", "msg_offset", "outcome", *READING_COLUMNS
    )


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a copy of the store across a restart and a full replay, without data loss or duplicates."""
    store = _copy_store(spark, data_dir)
    system.simulate_recovery(
        store,
        open_topic_log(spark, data_dir).read(READINGS_TOPIC),
        f"{store.path}/processor",
    )
    return store.traffic.read().select(
        *READING_COLUMNS, F.col("arrival").isNotNull().alias("is_new")
    )


def camera_store_init(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a store with the existing cameras, then insert incoming cameras whose id is not yet present."""
    store = Store(spark, output or scratch_path(spark, "store"))
    existing_cameras = load(spark, data_dir, "cctv_streams")
    store.cameras.insert_absent(existing_cameras)
    cameras = system.init_store(
        spark, store.path, table_path(data_dir, "cctv_load_rows")
    ).cameras.read()
    return cameras.join(
        existing_cameras.selectExpr("id", "true AS known"), "id", "left"
    ).selectExpr(
        *CAMERA_COLUMNS,
        "known IS NULL AS inserted",
        "created_at IS NOT NULL AS has_created_at",
    )
