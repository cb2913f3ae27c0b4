"""Database-style insert constraints for DataFrames, with a rejection reason for every rejected row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.operators.skew import split_skewed_keys
from roadpulse.scratch import materialize

ALREADY_STORED = "already_stored"
REDELIVERED = "redelivered"

_ROW_ID = "_row_id"
# Rows per bitmap word, one for each bit of a bigint.
_BLOCK_ROWS = 64


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add the row IDs used by `with_rejection_reason` and materialize. Return `df` as is if it already has them."""
    return (
        df
        if _ROW_ID in df.columns
        else materialize(df.withColumn(_ROW_ID, F.monotonically_increasing_id()))
    )


def with_rejection_reason(
    df: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_col: str,
    validation_error: Column,
    duplicate_reason: str,
) -> DataFrame:
    """Add a `reason` column, null for valid rows that can be inserted into `stored` without a unique key violation.

    The first matching reason applies:

    1. `validation_error`, if the row itself is invalid.
    2. `redelivered`, if `stored` has `order_col` and it shows that this same row was already inserted.
    3. `duplicate_reason`, if the stored row with the same key comes earlier by `order_col`.
    4. `already_stored`, if the key otherwise exists in `stored`.
    5. `duplicate_reason`, if a valid row in `df` with the same key comes earlier by `order_col`.

    Only the key, order and row ID columns are shuffled, and each result is joined back as two bits. Wide columns
    therefore avoid the shuffle even with tens of millions of conflicting keys. Callers that need `df` materialized
    anyway can save a write by passing it through `with_row_ids` first.
    """
    validated = with_row_ids(df).withColumn("reason", validation_error)
    candidates = validated.where(F.col("reason").isNull()).select(
        *keys, order_col, _ROW_ID
    )
    stored_order = (
        F.col(order_col)
        if order_col in stored.columns
        else F.lit(None).cast(df.schema[order_col].dataType)
    )
    stored_keys = stored.select(
        *keys, F.lit(True).alias("_stored"), stored_order.alias("_holder")
    )
    conflict_reason = (
        F.when(F.col(order_col) == F.col("_holder"), REDELIVERED)
        .when(F.col(order_col) > F.col("_holder"), duplicate_reason)
        .when(F.col("_stored"), ALREADY_STORED)
        .when(F.col(order_col) > F.col("_first"), duplicate_reason)
    )
    conflicts = _with_key_conflicts(
        candidates, stored_keys, list(keys), order_col
    ).select(_ROW_ID, conflict_reason.alias("_clash"))
    labelled = _with_label(
        validated, conflicts, "_clash", [REDELIVERED, ALREADY_STORED, duplicate_reason]
    )
    return labelled.select(
        *df.drop("reason").columns, F.coalesce("reason", "_clash").alias("reason")
    )


def _with_key_conflicts(
    candidates: DataFrame, stored_keys: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Add each key's minimum `order_col` as `_first` and left-join `stored_keys`.

    Skewed keys are handled separately so that no single task receives all rows of a hot key.
    """
    unskewed, skewed = split_skewed_keys(candidates, keys)
    unskewed = unskewed.withColumn(
        "_first", F.min(order_col).over(Window.partitionBy(*keys))
    ).join(stored_keys, keys, "left")
    if skewed is None:
        return unskewed
    skewed_lookup = materialize(
        skewed.groupBy(*keys)
        .agg(F.min(order_col).alias("_first"))
        .join(stored_keys, keys, "left")
    )
    return unskewed.unionByName(join_lookup(skewed, skewed_lookup, keys))


def _with_label(
    df: DataFrame, labelled: DataFrame, label_col: str, labels: list[str]
) -> DataFrame:
    """Join `label_col` from `labelled` by row ID. Its value is null or one of a small set of `labels`.

    Labels are encoded as integers from 1, with one bitmap word per code bit and block of consecutive row IDs.
    The lookup table takes under a byte per row, so it can be broadcast even when `labelled` is far too large.
    """
    block = F.expr(f"{_ROW_ID} DIV {_BLOCK_ROWS}")
    bit_offset = f"int({_ROW_ID} % {_BLOCK_ROWS})"
    bits = range(len(labels).bit_length())
    encoded = labelled.where(F.col(label_col).isNotNull()).withColumn(
        "_label", F.array_position(F.lit(labels), F.col(label_col))
    )
    bitmap_aggs = [
        F.expr(
            f"bit_or(shiftleft(bigint(getbit(_label, {bit})), {bit_offset})) AS _word{bit}"
        )
        for bit in bits
    ]
    bitmaps = materialize(encoded.groupBy(block.alias("_block")).agg(*bitmap_aggs))
    label_code = sum(
        F.expr(f"getbit(_word{bit}, {bit_offset})") * 2**bit for bit in bits
    )
    joined = join_lookup(df.withColumn("_block", block), bitmaps, ["_block"], "left")
    return joined.select(
        *df.columns, F.get(F.lit(labels), label_code - 1).alias(label_col)
    )
