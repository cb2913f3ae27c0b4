"""Tests for the store's key constraint: rejection reasons and shuffle volume."""

import random

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.constraints import with_rejection_reason
from roadpulse.schemas import MESSAGE
from roadpulse.settings import BROADCAST_BYTES
from roadpulse.sources.brokers import READINGS_TOPIC, FolderBroker
from roadpulse.sources.store import Store
from roadpulse.streaming.processor import Processor
from tests.support import (
    assert_same_rows,
    message,
    collect_rows,
    stage_figures,
    write_rows,
)

PADDING_BYTES = 1000


def _generate_padding(seed: int) -> bytes:
    """Return incompressible random bytes to use as synthetic test data."""
    return random.Random(seed).randbytes(PADDING_BYTES)


@pytest.fixture
def few_broadcasts(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_assigns_rejection_reason_per_row(request, session):
    session = request.getfixturevalue(session)
    rng = random.Random(0)
    keys = [rng.choice([None, 0, 1, *rng.sample(range(200), 7)]) for _ in range(600)]
    stored_positions = {
        key: rng.choice([None, 300, keys.index(key)])
        for key in range(0, 200, 2)
        if key in keys
    }

    def get_expected_reason(key, position):
        if key is None:
            return "no_key"
        if key not in stored_positions:
            return "repeat" if position > keys.index(key) else None
        if stored_positions[key] is None or position < stored_positions[key]:
            return "already_stored"
        return "redelivered" if position == stored_positions[key] else "repeat"

    batch_df = session.createDataFrame(
        list(enumerate(keys)), "place int, key int"
    ).coalesce(2)
    stored_df = session.createDataFrame(
        list(stored_positions.items()), "key int, place int"
    )
    result_df = with_rejection_reason(
        batch_df,
        stored_df,
        ["key"],
        "place",
        F.when(F.isnull("key"), "no_key"),
        "repeat",
    )
    assert_same_rows(
        result_df, [(i, key, get_expected_reason(key, i)) for i, key in enumerate(keys)]
    )


def test_large_columns_are_not_shuffled_when_conflicting_keys_exceed_broadcast_limit(
    few_broadcasts,
):
    count = 2000
    df = few_broadcasts.createDataFrame(
        [(n, n, _generate_padding(n)) for n in range(count)],
        "id long, place int, raw binary",
    )
    stored_df = few_broadcasts.range(0, count, 2)
    with stage_figures(few_broadcasts, "shuffleWriteBytes") as shuffle_bytes:
        result_df = with_rejection_reason(
            df, stored_df, ["id"], "place", F.expr("string(NULL)"), "repeat"
        )
        assert_same_rows(
            result_df,
            [
                (n, n, _generate_padding(n), None if n % 2 else "already_stored")
                for n in range(count)
            ],
        )
    assert sum(shuffle_bytes) < count * PADDING_BYTES / 4


def test_rate_limited_batch_is_backfilled_without_shuffling_message_values(
    spark, tmp_path, monkeypatch
):
    messages = [message(offset, _generate_padding(offset)) for offset in range(2000)]
    write_rows(tmp_path / "topic" / "all.parquet", MESSAGE, messages)
    broker = FolderBroker(spark, str(tmp_path / "topic"), files_per_batch=1)
    job = Processor(spark, tmp_path, Store(spark, tmp_path).traffic)
    applied_rows = []
    monkeypatch.setattr(
        job,
        "apply",
        lambda df: applied_rows.extend(collect_rows(df.select("msg_offset", "value"))),
    )
    with stage_figures(spark, "shuffleWriteBytes") as shuffle_bytes:
        job.first_stage(broker).apply(spark.createDataFrame(messages[3:], MESSAGE))
    assert_same_rows(
        applied_rows, broker.read(READINGS_TOPIC).select("msg_offset", "value")
    )
    assert sum(shuffle_bytes) < len(messages) * PADDING_BYTES / 4
