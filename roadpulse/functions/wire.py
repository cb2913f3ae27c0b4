"""JSON serialization and deserialization of readings in topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.schemas import READING_SCHEMA

_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "_unread"}

# Patterns matching the Spark variant types accepted for each numeric JSON field.
_NUMBER_TYPES = {
    "avg_speed": "^(BIGINT|DECIMAL|DOUBLE)",
    "travel_time": "^BIGINT",
    "timestamp": "^(BIGINT|DECIMAL|DOUBLE)",
}


def encode_reading() -> Column:
    """Serialize the four reading columns as a UTF-8 JSON object.

    `to_json` is used only to escape the ID, because it quotes NaN and infinities, which consumers expect unquoted.
    """
    link_id_json = F.to_json(F.struct("link_id"), {"ignoreNullFields": "false"})
    parts = [F.rtrim(link_id_json, F.lit("}"))]
    for name in _NUMBER_TYPES:
        parts += [
            F.lit(f',"{name}":'),
            F.coalesce(F.col(name).cast("string"), F.lit("null")),
        ]
    return F.concat(*parts, F.lit("}")).cast("binary")


def is_json_object(text: Column) -> Column:
    """Check whether the text is a single complete JSON object, regardless of its fields."""
    parsed = F.from_json(text, "_unread string", _CORRUPT_RECORD_OPTIONS)
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias("_unread"))
    ) & F.is_valid_utf8(text)


def _resolve_duplicate_field(name: str) -> Column:
    """Return the parsed field, or null if its last occurrence has the wrong type.

    For a duplicate key, `from_json` ignores a mistyped value and keeps the earlier one.
    """
    typed_value = F.col(f"_typed.{name}")
    last_value = F.col(f"_last.{name}")
    is_valid = F.schema_of_variant(last_value).rlike(_NUMBER_TYPES[name]) & (
        F.try_variant_get(last_value, "$", "double") == typed_value
    )
    return F.when(F.col("_last").isNull() | is_valid, typed_value).alias(name)


def with_decoded_reading(
    messages: DataFrame, schema: str = READING_SCHEMA
) -> DataFrame:
    """Add the four reading columns decoded from `value`.

    Malformed JSON sets all four to null. A missing or mistyped field sets only that column to null.
    """
    text = F.col("value").cast("string")
    typed_fields = F.from_json(
        text, f"{schema}, _unread string", _CORRUPT_RECORD_OPTIONS
    )
    variant_fields = F.from_json(
        text, ", ".join(f"{name} variant" for name in _NUMBER_TYPES)
    )
    reading = F.struct("_typed.link_id", *map(_resolve_duplicate_field, _NUMBER_TYPES))
    # The generator blocks predicate pushdown, so downstream filters cannot cause the JSON to be parsed again.
    return (
        messages.withColumn("_typed", typed_fields)
        .withColumn(
            "_last", F.when(F.col("_typed._unread").isNotNull(), variant_fields)
        )
        .select(*messages.columns, F.inline(F.array(reading)))
    )
