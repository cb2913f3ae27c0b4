"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadpulse.operators.skew import SALT, with_salts
from roadpulse.settings import BROADCAST_BYTES

# Fixed size of a value in a broadcast hash table, excluding variable-length content.
_FIELD_BYTES = 16


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content_bytes = _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    else:
        return F.lit(_FIELD_BYTES)
    return _FIELD_BYTES + F.coalesce(content_bytes, F.lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `df` is within the broadcast threshold.

    The estimate scans the rows because compressed file size is a poor proxy for memory use.
    """
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(df)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `left` to spread them across tasks."""
    left, right = with_salts(left, right, keys)
    return left.join(right, [*keys, SALT], how).drop(SALT)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a lookup table with few rows per key, broadcasting it if it fits and salting otherwise.

    `lookup` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, how)
