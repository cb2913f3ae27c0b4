"""Test each streaming job over several micro-batches, with a crash after each write and a full replay."""

import math
import os
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadpulse.functions.wire import with_decoded_reading
from roadpulse.ingest import sql as ingest_sql
from roadpulse.plans import sql as plans_sql
from roadpulse.schemas import (
    MESSAGE,
    READING_SCHEMA,
    READING_COLUMNS,
    PUBLISHED_READING_SCHEMA,
    TABLE_SCHEMAS,
)
from roadpulse.sources import tables
from roadpulse.sources.brokers import READINGS_TOPIC, FolderBroker
from roadpulse.sources.datasets import load, stream_files
from roadpulse.sources.link_list import write_lines
from roadpulse.sources.store import Store
from roadpulse.streaming import aggregates, monitors, sql, state
from roadpulse.streaming.aggregates import SlidingSpeed
from roadpulse.streaming.collector import Collector
from roadpulse.streaming.jobs import Until
from roadpulse.streaming.monitors import CongestionAlerts, SilentLinks
from roadpulse.streaming.processor import FeedRouter, Processor
from tests.awkward import generate_edge_case_tables
from tests.support import (
    FRIDAY_EPOCH_S,
    assert_same_rows,
    message,
    make_reading_json,
    run_sql,
    write_rows,
)

N_BATCHES = 3
SIMULATED_CRASH_MESSAGE = "crash made up for the test"


def _write_batch_file(folder: Path, schema: str, batch_id: int, rows) -> None:
    write_rows(folder / f"{batch_id}.parquet", schema, rows)
    os.utime(
        folder / f"{batch_id}.parquet",
        (FRIDAY_EPOCH_S + batch_id, FRIDAY_EPOCH_S + batch_id),
    )


@dataclass
class Trial:
    """Test harness that feeds one job the edge-case tables as batch files under `folder`."""

    spark: object
    folder: Path
    data_dir: str
    crashes: dict

    def __post_init__(self):
        self.path = str(self.folder / "job")
        self._sources = set()

    def stream(self, name: str):
        self._sources.add(name)
        (self.folder / name).mkdir(exist_ok=True)
        return stream_files(self.spark, str(self.folder / name), TABLE_SCHEMAS[name])

    def messages(self):
        return self.stream("topic_messages").where(f"topic = '{READINGS_TOPIC}'")

    def endure(self, job, stream_df):
        """Run all batches, then replay them. The middle batch crashes after each write in turn until it succeeds."""
        for batch_id in range(N_BATCHES):
            self.land(batch_id)
            self.run(job, stream_df, Until.DRAINED, crashing=batch_id == 1)
        return job.run(stream_df, progress_path=f"{self.path}/_other_progress")

    def land(self, batch_id: int) -> None:
        """Write one batch file per source. Rows are unordered, so later batches also contain earlier arrivals."""
        table_rows = generate_edge_case_tables()
        for name in self._sources:
            size = -(-len(table_rows[name]) // N_BATCHES)
            _write_batch_file(
                self.folder / name,
                TABLE_SCHEMAS[name],
                batch_id,
                table_rows[name][batch_id * size : (batch_id + 1) * size],
            )

    def run(self, job, source, stop_condition: Until, crashing: bool) -> None:
        self.crashes[self.path] = set() if crashing else None
        while True:
            try:
                job.run(source, stop_condition)
                break
            except StreamingQueryException as error:
                assert SIMULATED_CRASH_MESSAGE in str(error)
        assert not crashing or self.crashes[self.path]

    def check(self, result_df, expected_sql: str) -> None:
        assert_same_rows(result_df, run_sql(self.data_dir, expected_sql))


def _processor(trial: Trial) -> None:
    job = Processor(trial.spark, trial.path, Store(trial.spark, trial.path).traffic)
    trial.stream("topic_messages")
    broker = FolderBroker(
        trial.spark, str(trial.folder / "topic_messages"), files_per_batch=1
    )
    for batch_id in range(N_BATCHES):
        trial.land(batch_id)
    for batch_id in range(N_BATCHES):
        trial.run(job, broker, Until.FIRST_BATCH, crashing=batch_id == 0)
    job.run(broker, progress_path=f"{trial.path}/_other_progress")
    trial.check(job.table.readings(), sql.STREAM_INGEST)
    key_cols = ["msg_partition", "msg_offset"]
    processed_df = (
        job.table.read()
        .select("arrival.*")
        .select(key_cols)
        .union(job.quarantine.read().select(key_cols))
    )
    trial.check(
        processed_df,
        f"SELECT msg_partition, msg_offset FROM topic_messages WHERE topic = '{READINGS_TOPIC}'",
    )


def _collector(trial: Trial) -> None:
    link_list_path = str(trial.folder / "links")
    write_lines(load(trial.spark, trial.data_dir, "link_list_lines"), link_list_path)
    broker = FolderBroker(trial.spark, f"{trial.path}/topic")
    job = trial.endure(
        Collector(trial.spark, trial.path, link_list_path, broker),
        trial.stream("poll_responses"),
    )
    published_df = with_decoded_reading(
        broker.read(READINGS_TOPIC), PUBLISHED_READING_SCHEMA
    ).select(READING_COLUMNS)
    trial.check(published_df, plans_sql.COLLECT_AND_PUBLISH)
    listed_polls_sql = f"WITH {ingest_sql.LISTED_CTE}, {ingest_sql.POLLS_CTE} FROM polls SEMI JOIN listed USING (link_id)"
    rejected_df = job.rejects.read().select("poll_id", "reason")
    trial.check(
        rejected_df, f"{listed_polls_sql} SELECT poll_id, reason WHERE reason NOT NULL"
    )
    select_list = (
        "cycle_id, count(*), count(*) - count(reason), min(fetched_at), max(fetched_at)"
    )
    trial.check(
        job.cycles(), f"{listed_polls_sql} SELECT {select_list} GROUP BY cycle_id"
    )


def _router(trial: Trial) -> None:
    job = trial.endure(
        FeedRouter(trial.spark, trial.path), trial.stream("topic_messages")
    )
    trial.check(job.daily_counts(), sql.STREAM_ROUTE_TOPICS)
    signals_df = trial.spark.read.parquet(f"{trial.path}/feeds/table=smart-signal")
    assert_same_rows(signals_df.select("topic").distinct(), [("smart-signal",)])


def _latest(trial: Trial) -> None:
    job = state.LatestReadings(trial.spark, trial.path)
    job.start_from(load(trial.spark, trial.data_dir, "traffic_data"))
    trial.check(trial.endure(job, trial.messages()).readings(), sql.STREAM_LATEST_STATE)


def _incident_readings(trial: Trial) -> None:
    job = monitors.IncidentReadings(trial.spark, trial.path)
    stream_df = job.both_streams(
        trial.stream("incident_reports"), trial.stream("traffic_data")
    )
    trial.check(trial.endure(job, stream_df).table.read(), sql.STREAM_INCIDENT_READINGS)


def _make_single_table_scenario(
    job_class,
    source: str | None,
    expected_sql: str,
    get_result=lambda job: job.table.read(),
) -> Callable:
    def run_scenario(trial: Trial) -> None:
        stream_df = trial.stream(source) if source else trial.messages()
        trial.check(
            get_result(trial.endure(job_class(trial.spark, trial.path), stream_df)),
            expected_sql,
        )

    return run_scenario


SCENARIOS = {
    "collector": _collector,
    "alerts": _make_single_table_scenario(
        CongestionAlerts,
        "traffic_data",
        sql.STREAM_CONGESTION_ALERTS,
        CongestionAlerts.alerts,
    ),
    "incident_readings": _incident_readings,
    "sliding_speed": _make_single_table_scenario(
        SlidingSpeed, None, sql.STREAM_SLIDING_SPEED, SlidingSpeed.windows
    ),
    "processor": _processor,
    "router": _router,
    "latest": _latest,
    "incidents": _make_single_table_scenario(
        state.IncidentStates, "incident_reports", sql.INCIDENT_STATE_UPSERT
    ),
    "statistics": _make_single_table_scenario(
        aggregates.LinkStatistics, None, sql.STREAM_LINK_STATS
    ),
    "poll_health": _make_single_table_scenario(
        aggregates.PollHealth, "poll_responses", sql.STREAM_POLL_HEALTH
    ),
    "silences": _make_single_table_scenario(
        SilentLinks, "traffic_data", sql.STREAM_SILENT_LINKS, SilentLinks.silences
    ),
}


@pytest.fixture(scope="module")
def trials(request, spark, awkward_dir, tmp_path_factory):
    """Run the selected scenarios in a thread pool. Fault injection crashes a job once after it writes each table."""
    crashes = {}
    original_staging_folder = tables.staging_folder

    @contextmanager
    def write_and_crash(session, path):
        with original_staging_folder(session, path) as staging_path:
            yield staging_path
        crashed_paths = crashes.get(str(Path(path).parent))
        if crashed_paths is not None and path not in crashed_paths:
            crashed_paths.add(path)
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "trials" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(tables, "staging_folder", write_and_crash)
        yield {
            name: pool.submit(
                SCENARIOS[name],
                Trial(spark, tmp_path_factory.mktemp(name), awkward_dir, crashes),
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", SCENARIOS)
def test_job_output_is_correct_after_crashes_and_replay(trials, name):
    trials[name].result()


def test_stopped_processor_resumes_from_unread_messages(spark, tmp_path):
    for i in range(3):
        _write_batch_file(
            tmp_path / "topic",
            MESSAGE,
            i,
            [message(i, make_reading_json("a", 1.0, 1, FRIDAY_EPOCH_S + i))],
        )
    broker = FolderBroker(spark, str(tmp_path / "topic"), files_per_batch=1)
    job = Processor(spark, tmp_path, Store(spark, tmp_path).traffic)
    assert job.run(broker, Until.FIRST_BATCH).table.read().count() == 1
    assert job.run(broker).table.read().count() == 3


def test_strict_processor_fails_on_malformed_message_without_writing_batch(
    spark, tmp_path
):
    _write_batch_file(
        tmp_path / "topic",
        MESSAGE,
        0,
        [
            message(0, make_reading_json("a", 1.0, 1, FRIDAY_EPOCH_S)),
            message(1, b"junk"),
        ],
    )
    job = Processor(spark, tmp_path, Store(spark, tmp_path).traffic, strict=True)
    with pytest.raises(
        StreamingQueryException, match="null_key in partition 0 at offset 1"
    ):
        job.run(FolderBroker(spark, str(tmp_path / "topic")), Until.STOPPED)
    assert job.table.is_empty()


def test_running_job_processes_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    job = aggregates.LinkStatistics(session, tmp_path / "job")
    broker = FolderBroker(session, str(tmp_path / "topic"))
    broker.create()
    thread = threading.Thread(
        target=job.run, args=(broker.stream(READINGS_TOPIC), Until.STOPPED), daemon=True
    )
    thread.start()
    messages = [
        (make_reading_json("a", 4.0, 1, FRIDAY_EPOCH_S), float(FRIDAY_EPOCH_S), 1)
    ]
    broker.publish(
        READINGS_TOPIC,
        session.createDataFrame(
            messages, "value binary, sent_at double, sequence bigint"
        ),
    )
    while not job.table.exists():
        thread.join(0.1)
        assert thread.is_alive()
    session.streams.active[0].stop()
    thread.join()
    assert not session.streams.active
    assert_same_rows(job.table.read(), [("a", 4.0, 1)])


def test_reading_gap_is_reported_while_open_and_removed_when_backfilled(
    spark, tmp_path
):
    job = SilentLinks(spark, tmp_path)
    for batch, expected_gaps in [
        ([("a", 0.0), ("b", 2000.0)], [("a", 0.0, None, 2000.0)]),
        ([("a", 3600.0)], [("a", 0.0, 3600.0, 3600.0)]),
        ([("a", 1800.0)], []),
    ]:
        job.apply(
            spark.createDataFrame(
                [(link, None, None, timestamp) for link, timestamp in batch],
                READING_SCHEMA,
            )
        )
        assert_same_rows(job.silences(), expected_gaps)


def test_late_messages_are_quarantined_and_future_timestamps_do_not_make_others_late(
    spark, tmp_path
):
    job = SlidingSpeed(spark, tmp_path)
    for offset, (link, delay) in enumerate(
        [("future", -1e6), ("on time", 600), ("late", 600.5), ("absurd", -1e300)]
    ):
        job.apply(
            spark.createDataFrame(
                [
                    message(
                        offset, make_reading_json(link, 9.0, 1, FRIDAY_EPOCH_S - delay)
                    )
                ],
                MESSAGE,
            )
        )
    assert_same_rows(
        job.windows().groupBy("link_id").count(), [("future", 6), ("on time", 6)]
    )
    assert_same_rows(
        job.set_aside().select("reason", "arrival.msg_offset"),
        [("late", 2), ("absurd_time", 3)],
    )


def _make_partitioned_broker(
    spark, folder: Path, partitions: tuple[int, int]
) -> FolderBroker:
    """Build a broker with one batch file per partition. `a`, `b` and `c` arrive first in partition 1, `d` in 0."""
    partition_readings = [
        [
            ("d", 7.0, 0, 10),
            ("a", 99.0, 0, 50),
            ("c", 1e300, 0, 60),
            ("c", 0.1, 1, 70),
            ("b", math.nan, 0, 700),
        ],
        [
            ("a", 11.0, 0, 1),
            ("b", 5.0, 0, 2),
            ("c", None, 0, 3),
            ("d", math.inf, 0, 800),
        ],
    ]
    for batch_id, partition in enumerate(partitions):
        rows = [
            message(
                offset,
                make_reading_json(link, speed, 1, FRIDAY_EPOCH_S + event_time),
                FRIDAY_EPOCH_S + append_time,
                partition,
            )
            for offset, (link, speed, event_time, append_time) in enumerate(
                partition_readings[partition]
            )
        ]
        _write_batch_file(folder / "topic", MESSAGE, batch_id, rows)
    return FolderBroker(spark, str(folder / "topic"), files_per_batch=1)


@pytest.mark.parametrize("partitions", [(0, 1), (1, 0)])
def test_deduplication_keeps_first_arrival_regardless_of_batch_order(
    spark, tmp_path, partitions
):
    broker = _make_partitioned_broker(spark, tmp_path, partitions)
    expected = [("a", 11.0), ("b", 5.0), ("c", 0.1), ("d", 7.0)]
    processor = Processor(
        spark, tmp_path / "store", Store(spark, tmp_path / "store").traffic
    ).run(broker)
    assert_same_rows(
        processor.table.read().select("link_id", "avg_speed"), [*expected, ("c", None)]
    )
    rejected_df = processor.quarantine.read().select("link_id", "reason")
    assert_same_rows(rejected_df, [(link, "duplicate_key") for link in "abcd"])

    latest_job, stats_job, sliding_job = (
        job_class(spark, tmp_path / job_class.__name__).run(
            broker.stream(READINGS_TOPIC)
        )
        for job_class in (state.LatestReadings, aggregates.LinkStatistics, SlidingSpeed)
    )
    assert_same_rows(latest_job.readings().select("link_id", "avg_speed"), expected)
    assert_same_rows(
        stats_job.table.read(),
        [(link, speed, 1 + (link == "c")) for link, speed in expected],
    )
    assert_same_rows(
        sliding_job.windows().select("link_id", "mean_speed"), expected * 6
    )
    assert sliding_job.set_aside().isEmpty()


def test_window_is_removed_when_its_only_reading_is_replaced_by_invalid_reading(
    spark, tmp_path
):
    job = SlidingSpeed(spark, tmp_path)
    for speed, append_time, n_windows in [(9.0, 5, 6), (0.0, 4, 0), (8.0, 3, 6)]:
        row = message(
            append_time,
            make_reading_json("a", speed, 1, FRIDAY_EPOCH_S),
            FRIDAY_EPOCH_S + append_time,
        )
        job.apply(spark.createDataFrame([row], MESSAGE))
        assert job.windows().count() == n_windows


class _FakeDatabaseTable:
    """In-memory test double for a database table."""

    def __init__(self, spark):
        self.spark, self.rows = spark, []

    def create(self):
        pass

    def matching(self, df):
        return self.spark.createDataFrame(self.rows, READING_SCHEMA)

    def append(self, df):
        self.rows += df.select(READING_COLUMNS).collect()


def test_batch_redelivery_to_database_is_idempotent(spark, tmp_path):
    job = Processor(spark, tmp_path, _FakeDatabaseTable(spark), strict=True)
    rows = [
        message(n, make_reading_json("a", speed, None, FRIDAY_EPOCH_S + n))
        for n, speed in enumerate([1.0, None, math.nan])
    ]
    for _ in range(2):
        job.apply(spark.createDataFrame(rows, MESSAGE))
    assert len(job.table.rows) == 3 and job.quarantine.is_empty()
    with pytest.raises(ValueError, match="already_stored"):
        job.apply(
            spark.createDataFrame(
                [message(9, make_reading_json("a", 2.0, None, FRIDAY_EPOCH_S))], MESSAGE
            )
        )


@pytest.mark.parametrize("job_class", [CongestionAlerts, SilentLinks])
def test_single_link_batch_recomputes_only_tail_of_link_history(
    spark, tmp_path, job_class, monkeypatch
):
    job = job_class(spark, tmp_path)
    history = [
        (link, [5.0, 50.0][hour % 2], 1, FRIDAY_EPOCH_S + 3600.0 * hour)
        for link in "abc"
        for hour in range(30)
    ]
    job.apply(spark.createDataFrame(history, READING_SCHEMA))

    revise_args = []
    monkeypatch.setattr(
        job.table, "revise", lambda *dfs: revise_args.extend(df.collect() for df in dfs)
    )
    job.apply(
        spark.createDataFrame(
            [("a", 5.0, 1, FRIDAY_EPOCH_S + 3600.0 * 40)], READING_SCHEMA
        )
    )
    assert [[row.link_id for row in rows] for rows in revise_args] == [
        ["a"],
        ["a", "a"],
    ]
