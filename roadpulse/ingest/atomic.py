"""Append messages in atomic batches: a single invalid row rejects its entire batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import MINUTE, period_start
from roadpulse.ingest.messages import (
    BatchRejectedError,
    decode_messages,
    is_rejected,
    validate_messages,
    filter_valid_keys,
)
from roadpulse.operators.constraints import with_row_ids
from roadpulse.operators.joins import join_lookup
from roadpulse.scratch import materialize
from roadpulse.sources.store import ReadingTable
from roadpulse.sources.tables import DailyTable

_BATCH_KEYS = ["minute_start", "msg_partition"]


def append_atomic_batches(
    messages: DataFrame,
    table: ReadingTable,
    quarantine: DailyTable,
    strict: bool = False,
) -> DataFrame:
    """Append messages in atomic batches, one per partition and minute, and return a summary of each batch.

    A rejected batch is written to `quarantine` in full, with a null reason on its valid messages. A key conflicts
    with that of any earlier message, even one that was not written, so batch outcomes are independent and can be
    validated in one pass. With `strict`, a rejected batch raises `BatchRejectedError`, and only the batches before
    the first rejected one are appended.
    """
    decoded = with_row_ids(decode_messages(messages))
    validated = validate_messages(decoded, table.matching(filter_valid_keys(decoded)))
    validated = validated.withColumn(
        "minute_start", period_start(F.unix_seconds("appended_at"), MINUTE)
    )
    batches = materialize(
        validated.groupBy(*_BATCH_KEYS).agg(
            F.count("*").alias("n_messages"), F.count_if(is_rejected()).alias("n_bad")
        )
    )

    first_rejected = (
        batches.where("n_bad > 0").orderBy(*_BATCH_KEYS).first() if strict else None
    )
    batches_to_process = batches
    if first_rejected:
        cutoff_key = F.struct(
            *(
                F.lit(first_rejected[name]).cast("bigint").alias(name)
                for name in _BATCH_KEYS
            )
        )
        batches_to_process = batches.where(F.struct(*_BATCH_KEYS) <= cutoff_key)
    batch_messages = join_lookup(validated, batches_to_process, _BATCH_KEYS)
    quarantine.insert_absent(batch_messages.where("n_bad > 0"))
    table.append(batch_messages.where("n_bad = 0 AND reason IS NULL"))
    if first_rejected:
        raise BatchRejectedError(
            f"{first_rejected.n_bad} bad messages in partition {first_rejected.msg_partition} at {first_rejected.minute_start}"
        )
    written_count = F.expr("if(n_bad = 0, n_messages, 0) AS n_written")
    return batches.select(
        "msg_partition", "minute_start", "n_messages", "n_bad", written_count
    )
