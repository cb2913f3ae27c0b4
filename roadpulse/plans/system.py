"""End-to-end pipeline orchestration, from store initialization to reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.fusion.dashboard import fuse_all
from roadpulse.ingest.cameras import load_cameras
from roadpulse.schemas import CAMERA_LOAD_SCHEMA, FEEDS, POLL_RESPONSE_SCHEMA
from roadpulse.serving.readings import statistics
from roadpulse.serving.requests import build_overview_responses
from roadpulse.sources.brokers import (
    READINGS_TOPIC,
    Broker,
    FolderBroker,
    open_topic_log,
)
from roadpulse.sources.database import DatabaseTable
from roadpulse.sources.datasets import load, stream_files
from roadpulse.sources.files import child_names
from roadpulse.sources.store import ReadingTable, Store
from roadpulse.streaming.collector import Collector
from roadpulse.streaming.jobs import Until
from roadpulse.streaming.processor import FeedRouter, Processor

# A Parquet row group is read by one task. Small row groups let all cores decode a batch written by only a few tasks.
_TOPIC_ROW_GROUP_BYTES = 4 * 1024 * 1024


def init_store(
    spark: SparkSession, store_path: str, camera_load_path: str | None = None
) -> Store:
    """Create the reading and camera tables if they do not exist, then load any new cameras."""
    store = Store(spark, store_path)
    store.create()
    if camera_load_path:
        load_cameras(
            store, spark.read.schema(CAMERA_LOAD_SCHEMA).parquet(camera_load_path)
        )
    return store


def migrate(database: DatabaseTable, store: Store) -> None:
    """Copy the database's readings and cameras that are missing from `store`. Reruns insert only new rows."""
    store.traffic.insert_absent(database.readings())
    store.cameras.insert_absent(database.cameras())


def collect(
    spark: SparkSession,
    link_list_path: str,
    responses_path: str,
    broker: Broker,
    work_path: str,
    until: Until = Until.DRAINED,
    files_per_batch: int | None = None,
) -> Collector:
    """Publish readings from the poll responses in `responses_path`. Rejects and checkpoints go to `work_path`."""
    collector = Collector(spark, work_path, link_list_path, broker)
    return collector.run(
        stream_files(spark, responses_path, POLL_RESPONSE_SCHEMA, files_per_batch),
        until,
    )


def ingest(
    spark: SparkSession,
    broker: Broker,
    table: ReadingTable | DatabaseTable,
    work_path: str,
    until: Until = Until.DRAINED,
    progress_path: str | None = None,
    strict: bool = False,
) -> Processor:
    """Stream the readings topic into `table`. `work_path` holds the quarantine and, by default, the checkpoint."""
    return Processor(spark, work_path, table, strict).run(broker, until, progress_path)


def run_system(
    spark: SparkSession,
    store_path: str,
    link_list_path: str,
    responses_path: str,
    backlog: Broker | None = None,
) -> DataFrame:
    """Initialize the store, run the collector, ingest `backlog` and then the collected messages, and return a report.

    The report contains per-link statistics, including counts of readings ingested from a topic and readings with a
    null travel time. Every stage checkpoints under `store_path`, so a rerun resumes where the last run stopped.
    """
    store = init_store(spark, store_path)
    topic_log = open_topic_log(spark, store.path)
    topic_log.create()
    collect(spark, link_list_path, responses_path, topic_log, f"{store.path}/collector")
    if backlog:
        ingest(spark, backlog, store.traffic, f"{store.path}/backlog")
    ingest(spark, topic_log, store.traffic, f"{store.path}/processor")

    report = statistics(
        store.traffic.read(),
        F.count("arrival.msg_offset").alias("n_new"),
        F.count_if(F.col("travel_time").isNull()).alias("n_without_travel_time"),
    )
    return report.select(
        "link_id", "count", "n_new", "n_without_travel_time", "avg_speed_mean"
    )


def run_dashboard(
    broker: Broker, store: Store, data_dir: str, progress_path: str | None = None
) -> DataFrame:
    """Ingest each topic into its own table, join them into the fused table, and build responses to link requests.

    `data_dir` holds the roads, incidents, forecasts, cameras and requests. Each stream is checkpointed, by default
    under the store path, and the fused table is replaced atomically, so rerunning after an interruption is idempotent.
    """
    spark = store.spark
    progress_path = progress_path or f"{store.path}/_progress"
    ingest(
        spark,
        broker,
        store.traffic,
        f"{store.path}/processor",
        progress_path=f"{progress_path}/readings",
    )
    side_feeds = broker.stream().where(F.col("topic") != READINGS_TOPIC)
    router = FeedRouter(spark, f"{store.path}/router").run(
        side_feeds, progress_path=f"{progress_path}/feeds"
    )
    store.dashboard.replace(
        fuse_all(store.traffic.readings(), router.feeds.read_parts(FEEDS), data_dir)
    )
    return build_overview_responses(
        load(spark, data_dir, "api_requests"), store.dashboard.read()
    )


def simulate_recovery(store: Store, messages: DataFrame, work_path: str) -> None:
    """Ingest `messages` while simulating two failures: a processor restart and a lost checkpoint.

    Messages are written to a topic directory in three batches, split by append time. The processor stops after the
    first, leaving the second unread. The third arrives while it is down. It then restarts from its checkpoint, and
    finally replays the whole topic with a new checkpoint.
    """
    spark = store.spark
    topic_path = f"{work_path}/topic"
    append_time = F.unix_micros("appended_at")
    first_cutoff, second_cutoff = messages.agg(
        F.percentile_approx(append_time, [1 / 3, 2 / 3], 100)
    ).first()[0] or (0, 0)

    def write_batch(batch_name: str, condition: Column) -> None:
        writer = messages.where(condition).write.option(
            "parquet.block.size", _TOPIC_ROW_GROUP_BYTES
        )
        writer.parquet(f"{topic_path}/{batch_name}")

    write_batch("first", append_time <= first_cutoff)
    write_batch("second", (append_time > first_cutoff) & (append_time <= second_cutoff))
    throttled_broker = FolderBroker(
        spark,
        topic_path,
        files_per_batch=len(child_names(spark, f"{topic_path}/first")),
    )
    ingest(spark, throttled_broker, store.traffic, work_path, Until.FIRST_BATCH)

    write_batch("third", append_time > second_cutoff)
    broker = FolderBroker(spark, topic_path)
    ingest(spark, broker, store.traffic, work_path)
    ingest(
        spark,
        broker,
        store.traffic,
        work_path,
        progress_path=f"{work_path}/_replay_progress",
    )
