import io
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from roadpulse import scratch
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources import link_list, service
from roadpulse.sources.brokers import KafkaBroker, from_kafka_records, open_broker
from roadpulse.sources.datasets import load
from tests.support import (
    FRIDAY_EPOCH_S,
    assert_same_rows,
    to_utc_datetime,
    collect_rows,
)


def test_link_list_preserves_order_and_duplicates_across_splits(spark, tmp_path):
    lines = ["　b\r", "", "a", " \t", "a", "# 길"] * 500
    (tmp_path / "links.txt").write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    links_df = link_list.assign_poll_order(
        link_list.read_numbered_lines(session, tmp_path / "links.txt")
    )
    non_blank_lines = [
        (line_no, line.strip()) for line_no, line in enumerate(lines, 1) if line.strip()
    ]
    assert_same_rows(
        links_df, [(*line, order) for order, line in enumerate(non_blank_lines, 1)]
    )


def test_missing_link_list_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        link_list.read_lines(spark, tmp_path / "absent.txt")


def test_polling_stores_every_response_and_continues_ids_across_runs(spark, tmp_path):
    # Fake service that echoes the URL, except for one link that never gets a response.
    def fake_fetch(url, timeout_s):
        return (None, None) if url.endswith("=1") else (200, f"{url} {timeout_s}")

    client = service.TrafficService(
        "service?link={link_id}", connections=2, link_pause_s=0.01, fetch=fake_fetch
    )
    links_df = spark.range(1, 31).selectExpr(
        "if(id = 2, 'a/b #', string(id)) AS link_id", "id AS poll_order"
    )
    landing_table = service.open_landing_table(spark, tmp_path)
    service.run_poll_cycles(client, links_df, landing_table, cycles=2, cycle_pause_s=0)
    service.run_poll_cycles(client, links_df, landing_table, cycles=1)

    polls = landing_table.read().orderBy("poll_id").collect()
    assert [poll.poll_id for poll in polls] == list(range(1, 91))
    assert_same_rows(
        landing_table.read().groupBy("cycle_id").count(), enumerate([26, 4] * 3, 1)
    )
    responses = [(poll.http_status, poll.payload) for poll in polls]
    assert responses[:2] == [(None, None), (200, "service?link=a%2Fb%20%23 10")]
    assert polls[1].fetched_at - polls[0].fetched_at >= 0.01


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.HTTPError("url", 503, "busy", None, io.BytesIO(b"later")),
            (503, "later"),
        ),
        (urllib.error.URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failures_without_raising(monkeypatch, failure, answer):
    def raise_failure(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", raise_failure)
    assert service.http_get("url", 1) == answer


def test_parses_kafka_uri_and_converts_records(spark):
    broker = open_broker(spark, "kafka://one:9092,two:9092")
    assert isinstance(broker, KafkaBroker)
    options = broker.source_options("t")
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one:9092,two:9092",
        "t",
    )

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        spark.createDataFrame(
            [(None, b"v", "t", 2, 5, to_utc_datetime(FRIDAY_EPOCH_S))], schema
        )
    )
    assert collect_rows(
        messages_df.selectExpr("* EXCEPT (appended_at)", "bigint(appended_at)")
    ) == [(5, "t", 2, b"v", FRIDAY_EPOCH_S)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_dir = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert scoped_dir.parent == checkpoint_dir
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_externally_partitioned_table_keeps_partition_column(spark, tmp_path):
    camera_links_df = spark.createDataFrame(
        [(1, "camera", "a")], TABLE_SCHEMAS["camera_links"]
    )
    camera_links_df.write.partitionBy("link_id").parquet(
        str(tmp_path / "camera_links.parquet")
    )
    assert_same_rows(load(spark, tmp_path, "camera_links"), camera_links_df)
