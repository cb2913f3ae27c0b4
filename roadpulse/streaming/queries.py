"""Streaming queries, each of which processes all available input in a data directory and then stops.

Tables and checkpoints are written to `output` (default: a new scratch directory). Reuse `output` to resume a run.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics.series import JAM_BELOW_KMH
from roadpulse.scratch import scratch_path
from roadpulse.sources.brokers import READINGS_TOPIC, open_topic_log
from roadpulse.sources.datasets import load, load_stream
from roadpulse.sources.store import Store
from roadpulse.streaming import monitors
from roadpulse.streaming.aggregates import LinkStatistics, PollHealth, SlidingSpeed
from roadpulse.streaming.processor import FeedRouter, Processor
from roadpulse.streaming.state import IncidentStates, LatestReadings


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the readings topic into a keyed table, quarantining invalid messages."""
    store = Store(spark, output or scratch_path(spark, "ingest"))
    Processor(spark, store.path, store.traffic).run(open_topic_log(spark, data_dir))
    return store.traffic.readings()


def stream_route_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route a single stream of all topics to one table per feed and return the daily counts."""
    job = FeedRouter(spark, output or scratch_path(spark, "feeds"))
    return job.run(open_topic_log(spark, data_dir).stream()).daily_counts()


def stream_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest reading per link from the readings topic."""
    job = LatestReadings(spark, output or scratch_path(spark, "latest"))
    job.start_from(load(spark, data_dir, "traffic_data"))
    return job.run(open_topic_log(spark, data_dir).stream(READINGS_TOPIC)).readings()


def incident_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current state of each incident from a stream with late and duplicate reports."""
    job = IncidentStates(spark, output or scratch_path(spark, "incidents"))
    return job.run(load_stream(spark, data_dir, "incident_reports")).table.read()


def stream_link_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the per-link statistics as messages arrive."""
    job = LinkStatistics(spark, output or scratch_path(spark, "statistics"))
    return job.run(open_topic_log(spark, data_dir).stream(READINGS_TOPIC)).table.read()


def stream_sliding_speed(
    spark: SparkSession,
    data_dir: str,
    max_delay_s: float = 600,
    output: str | None = None,
) -> DataFrame:
    """Aggregate speed per link over one-hour windows sliding every ten minutes, excluding late messages."""
    job = SlidingSpeed(spark, output or scratch_path(spark, "sliding"), max_delay_s)
    return job.run(open_topic_log(spark, data_dir).stream(READINGS_TOPIC)).windows()


def stream_poll_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the collectors' poll outcomes and success rate per ten-minute window."""
    job = PollHealth(spark, output or scratch_path(spark, "health"))
    return job.run(load_stream(spark, data_dir, "poll_responses")).table.read()


def stream_congestion_alerts(
    spark: SparkSession,
    data_dir: str,
    jam_below: float = JAM_BELOW_KMH,
    clear_from: float = monitors.CLEAR_THRESHOLD_KMH,
    output: str | None = None,
) -> DataFrame:
    """Raise and clear congestion alerts per link, using hysteresis to prevent flapping."""
    job = monitors.CongestionAlerts(
        spark, output or scratch_path(spark, "alerts"), jam_below, clear_from
    )
    return job.run(load_stream(spark, data_dir, "traffic_data")).alerts()


def stream_silent_links(
    spark: SparkSession,
    data_dir: str,
    silent_after_s: float = monitors.SILENCE_THRESHOLD_S,
    output: str | None = None,
) -> DataFrame:
    """Detect gaps in each link's readings, including ongoing gaps."""
    job = monitors.SilentLinks(
        spark, output or scratch_path(spark, "silences"), silent_after_s
    )
    return job.run(load_stream(spark, data_dir, "traffic_data")).silences()


def stream_incident_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the incident stream with the reading stream to show the traffic around each incident's start."""
    job = monitors.IncidentReadings(
        spark, output or scratch_path(spark, "incident-readings")
    )
    reports = load_stream(spark, data_dir, "incident_reports")
    readings = load_stream(spark, data_dir, "traffic_data")
    return job.run(job.both_streams(reports, readings)).table.read()
