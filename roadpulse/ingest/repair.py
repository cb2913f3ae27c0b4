"""Recover readings from quarantined messages whose key is missing or could not be parsed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import epoch_seconds
from roadpulse.functions.numbers import is_finite
from roadpulse.ingest.messages import (
    decode_messages,
    is_rejected,
    validate_messages,
    filter_valid_keys,
)
from roadpulse.operators.constraints import with_row_ids
from roadpulse.schemas import MESSAGE, MESSAGE_KEY, READING_SCHEMA, READING_COLUMNS
from roadpulse.sources.store import ReadingTable
from roadpulse.sources.tables import DailyTable

_OUTCOME_SCHEMA = (
    f"{MESSAGE}, outcome string, {READING_SCHEMA}, timestamp_substituted boolean"
)


def _build_json_key_pattern(name: str) -> str:
    """Build an ASCII case-insensitive regex for the JSON key `name`, allowing Unicode escapes for any character."""
    char_patterns = (
        rf"(?:{char}|\\u{ord(char):04x}|\\u{ord(char.upper()):04x})" for char in name
    )
    return rf'(?i)"{"".join(char_patterns)}"(?=\s*:)'


def _repair_json(text: Column) -> Column:
    """Unwrap a single-element JSON array and lowercase the four reading field names."""
    is_wrapped = F.size(F.from_json(text, "array<string>")) == 1
    text = F.when(is_wrapped, F.regexp_replace(text, r"\A\s*\[|\]\s*\z", "")).otherwise(
        text
    )
    for name in READING_COLUMNS:
        text = F.regexp_replace(text, _build_json_key_pattern(name), f'"{name}"')
    return text


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Repair the JSON and add the reading columns. Missing or invalid timestamps fall back to broker append time."""
    repaired = messages.withColumns(
        {"raw": F.col("value"), "value": _repair_json(F.col("value").cast("string"))}
    )
    is_invalid_timestamp = ~is_finite("timestamp").eqNullSafe(True)
    timestamp = F.when(is_invalid_timestamp, epoch_seconds("appended_at")).otherwise(
        F.col("timestamp")
    )
    output_columns = {
        "value": F.col("raw"),
        "timestamp": timestamp,
        "timestamp_substituted": is_invalid_timestamp,
    }
    return decode_messages(repaired).withColumns(output_columns).drop("raw")


def repair_quarantine(table: ReadingTable, quarantine: DailyTable) -> DailyTable:
    """Append readings recovered from `null_key` messages to `table` and return the repair outcomes table.

    Each outcome (`unrepairable`, `duplicate` or `inserted`) is stored with the raw value in `<quarantine>_repairs`.
    Messages that already have an outcome are skipped. Outcomes are written last and the store tracks each row's
    source message, so rerunning after an interruption reports the same results.
    """
    outcomes = DailyTable(
        table.spark,
        f"{quarantine.path}_repairs",
        _OUTCOME_SCHEMA,
        MESSAGE_KEY,
        "appended_at",
    )
    pending = outcomes.absent(
        quarantine.read().where("reason = 'null_key'").select(*MESSAGE_KEY, "value")
    )
    decoded = with_row_ids(decode_leniently(pending))
    validated = validate_messages(decoded, table.matching(filter_valid_keys(decoded)))
    table.append(validated.where("reason IS NULL"))

    is_unrepairable = F.col("reason").isin("null_key", "too_long").eqNullSafe(True)
    outcome = (
        F.when(is_unrepairable, "unrepairable")
        .when(is_rejected(), "duplicate")
        .otherwise("inserted")
    )
    values = {
        name: F.when(~is_unrepairable, F.col(name))
        for name in [*READING_COLUMNS, "timestamp_substituted"]
    }
    outcomes.append(validated.withColumns({"outcome": outcome, **values}))
    return outcomes
