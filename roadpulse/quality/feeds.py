"""Schema profiling: the fields and JSON types observed in each feed."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.schemas import MESSAGE_KEY
from roadpulse.scratch import materialize
from roadpulse.sources.datasets import ensure_parallelism

# The decoder below parses unquoted NaN, Infinity and -Infinity as bytes, a type no other JSON value decodes to.
_JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bytes: "non_finite",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def _infer_field_types(
    decoder: json.JSONDecoder, payload: bytes
) -> list[tuple[str, str]] | None:
    try:
        document = decoder.decode(payload.decode())
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    types = {
        name.encode(errors="replace").decode(): _JSON_TYPES[type(value)]
        for name, value in document.items()
    }
    return list(types.items())


def _infer_json_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Infer field types in Python, since Spark's JSON functions cannot distinguish 3.0 from 3 or NaN from "NaN"."""
    decoder = json.JSONDecoder(parse_int=len, parse_constant=str.encode)
    arrow_type = pa.list_(pa.struct({"field": pa.string(), "json_type": pa.string()}))
    for batch in batches:
        fields = pa.array(
            (
                _infer_field_types(decoder, payload)
                for payload in batch["value"].to_pylist()
            ),
            arrow_type,
        )
        yield batch.drop_columns("value").append_column("fields", fields)


def profile_schemas(messages: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen times for each topic, top-level field and JSON type.

    A field repeated in a message counts once, with its last value. `is_main` marks a field's most frequent type.
    """
    non_null = ensure_parallelism(messages.where("value IS NOT NULL"), *MESSAGE_KEY)
    schema = "topic string, at bigint, fields array<struct<field: string, json_type: string>>"
    inferred = non_null.select(
        "topic", F.unix_seconds("appended_at").alias("at"), "value"
    ).mapInArrow(_infer_json_schemas, schema)
    # Emit one extra row with a null field per JSON object, used to count the objects in each topic.
    fields = inferred.selectExpr("topic", "at", "inline(array_append(fields, NULL))")
    aggregates = (
        F.count("*").alias("n_messages"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )
    counts = materialize(fields.groupBy("topic", "field", "json_type").agg(*aggregates))
    totals = counts.where("field IS NULL").selectExpr(
        "topic", "n_messages AS n_objects"
    )
    rank = F.row_number().over(
        Window.partitionBy("topic", "field").orderBy(F.desc("n_messages"), "json_type")
    )
    return join_lookup(counts.where("field IS NOT NULL"), totals, ["topic"]).select(
        "topic",
        "field",
        "json_type",
        "n_messages",
        F.expr("n_messages / n_objects AS share"),
        "first_seen",
        "last_seen",
        (rank == 1).alias("is_main"),
    )
