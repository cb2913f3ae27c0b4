import math

import pytest

from roadpulse.ingest.atomic import append_atomic_batches
from roadpulse.ingest.cameras import camera_reject_table
from roadpulse.ingest.messages import BatchRejectedError, quarantine_table
from roadpulse.ingest.repair import repair_quarantine
from roadpulse.plans import queries, sql, system
from roadpulse.quality.queries import topic_store_reconcile
from roadpulse.schemas import CAMERA_LOAD_SCHEMA, MESSAGE, READING_SCHEMA
from roadpulse.serving.api import TrafficApi
from roadpulse.serving.rules import NotFound
from roadpulse.sources.store import Store
from roadpulse.streaming.processor import FeedRouter, Processor
from tests.support import (
    FRIDAY_EPOCH_S,
    assert_same_rows,
    message,
    make_reading_json,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)

HOUR, DAY = 3600.0, 86400.0

# Three one-minute batches; the second contains a synthetic malformed message.
BATCHED_MESSAGES = [
    message(
        0, make_reading_json("first", 1.0, 1, FRIDAY_EPOCH_S), at=FRIDAY_EPOCH_S + 59.9
    ),
    message(
        1, make_reading_json("second", 1.0, 1, FRIDAY_EPOCH_S), at=FRIDAY_EPOCH_S + 60
    ),
    message(2, b"junk", at=FRIDAY_EPOCH_S + 61),
    message(
        3, make_reading_json("third", 1.0, 1, FRIDAY_EPOCH_S), at=FRIDAY_EPOCH_S + 120
    ),
]


def test_atomic_load_rejects_batch_with_invalid_row_and_is_idempotent(spark, tmp_path):
    table = Store(spark, tmp_path).traffic
    quarantine = quarantine_table(spark, tmp_path / "refused")
    for _ in range(2):
        report_df = append_atomic_batches(
            spark.createDataFrame(BATCHED_MESSAGES, MESSAGE), table, quarantine
        )
        assert_same_rows(
            report_df,
            [
                (0, FRIDAY_EPOCH_S, 1, 0, 1),
                (0, FRIDAY_EPOCH_S + 60, 2, 1, 0),
                (0, FRIDAY_EPOCH_S + 120, 1, 0, 1),
            ],
        )
        assert_same_rows(table.read().select("link_id"), [("first",), ("third",)])
        assert_same_rows(
            quarantine.read().select("value", "reason"),
            [(BATCHED_MESSAGES[1][3], None), (b"junk", "null_key")],
        )


def test_strict_load_stops_at_first_rejected_batch(spark, tmp_path):
    table = Store(spark, tmp_path).traffic
    quarantine = quarantine_table(spark, tmp_path / "refused")
    with pytest.raises(BatchRejectedError):
        append_atomic_batches(
            spark.createDataFrame(BATCHED_MESSAGES, MESSAGE),
            table,
            quarantine,
            strict=True,
        )
    assert_same_rows(table.read().select("link_id"), [("first",)])


def test_init_store_is_idempotent(spark, tmp_path):
    camera_rows = [(2, "1", "later", ""), (1, "1", "first", ""), (3, "2", None, "")]
    write_rows(tmp_path / "load.parquet", CAMERA_LOAD_SCHEMA, camera_rows)
    store = system.init_store(spark, tmp_path / "store", str(tmp_path / "load.parquet"))
    rejected_df = camera_reject_table(store).read()
    assert_same_rows(
        rejected_df.select("row_no", "reason"), [(2, "duplicate_id"), (3, "null_field")]
    )
    store.traffic.append(spark.createDataFrame([("a", 1.0, 1, 1.0)], READING_SCHEMA))
    (camera,) = store.cameras.read().collect()
    assert camera.name == "first" and camera.created_at is not None

    system.init_store(spark, store.path, str(tmp_path / "load.parquet"))
    assert store.cameras.read().collect() == [camera]
    assert store.traffic.read().count() == 1


def test_pipeline_resumes_after_failure_between_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Processor, "run", lambda *_: 1 / 0)
        queries.end_to_end_report(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        report_df = queries.end_to_end_report(spark, awkward_dir, str(tmp_path))
        assert_same_rows(report_df, run_sql(awkward_dir, sql.END_TO_END_REPORT))


def test_dashboard_resumes_after_failure_and_preserves_table_on_failed_refresh(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_with_injected_failure(target, attr_name):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(target, attr_name, lambda *_, **__: 1 / 0)
            queries.feeds_to_dashboard(spark, awkward_dir, str(tmp_path))

    run_with_injected_failure(FeedRouter, "run")
    responses_df = queries.feeds_to_dashboard(spark, awkward_dir, str(tmp_path))
    assert_same_rows(responses_df, run_sql(awkward_dir, sql.FEEDS_TO_DASHBOARD))
    run_with_injected_failure(system, "fuse_all")

    api = TrafficApi(Store(spark, tmp_path))
    assert_same_rows(
        api.overview("a "),
        responses_df.where("link_id = 'a '").drop("request_id", "status").distinct(),
    )
    with pytest.raises(NotFound):
        api.overview("unknown")


def test_quarantine_repair_is_idempotent_after_interruption(
    spark, tmp_path, monkeypatch
):
    # Synthetic malformed messages, followed by one valid reading.
    payloads = [
        b' [ {"LINK_ID": "x", "Link_\\u0049d": "a", "Avg_Speed": NaN, "TIMESTAMP": 5} ] ',
        b'{"link_id": "a", "travel_time": 7, "timestamp": Infinity}',
        b'{"link_id": "a", "timestamp": "soon"}',
        b'[{"link_id": "stored", "timestamp": 1}]',
        b'[{"link_id": "b"}, {"link_id": "c"}]',
        b'{"link_id": "cut',
        b'{"link_id": "' + b"x" * 51 + b'"}',
        make_reading_json("stored", 1.0, 1, 1.0),
    ]
    job = Processor(spark, tmp_path, Store(spark, tmp_path).traffic)
    job.apply(
        spark.createDataFrame(
            [
                message(*record, at=FRIDAY_EPOCH_S + 0.25)
                for record in enumerate(payloads)
            ],
            MESSAGE,
        )
    )
    original_append = job.table.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.table, "append", lambda df: original_append(df) and 1 / 0)
        repair_quarantine(job.table, job.quarantine)

    inserted_rows = [("a", math.nan, None, 5.0), ("a", None, 7, FRIDAY_EPOCH_S + 0.25)]
    expected = [
        ("inserted", False),
        ("inserted", True),
        ("duplicate", True),
        ("duplicate", False),
    ]
    for _ in range(2):
        outcomes_df = (
            repair_quarantine(job.table, job.quarantine).read().orderBy("msg_offset")
        )
        assert (
            collect_rows(outcomes_df.select("outcome", "timestamp_substituted"))
            == expected + [("unrepairable", None)] * 3
        )
        assert [row.value for row in outcomes_df.collect()] == payloads[:-1]
        assert_same_rows(
            job.table.readings(), [("stored", 1.0, 1, 1.0), *inserted_rows]
        )


def test_reconciliation_writes_missing_readings_for_backfill(spark, tmp_path):
    missing = ("a", 2.0, None, 5.0)
    pending = ("a", 3.0, 3, 5.5)
    messages = [
        message(offset, make_reading_json(*reading))
        for offset, reading in enumerate([missing, missing, pending])
    ]
    data_dir = write_tables(
        tmp_path, traffic_data=[("b", 1.0, 1, 5.0)], topic_messages=messages
    )
    assert collect_rows(
        topic_store_reconcile(spark, data_dir, str(tmp_path / "lost"))
    ) == [("a", 0, 0, 1, 1)]
    assert collect_rows(spark.read.parquet(str(tmp_path / "lost"))) == [missing]
