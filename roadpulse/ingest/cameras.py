"""Load cameras into the store, inserting only IDs that do not already exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.constraints import with_rejection_reason
from roadpulse.schemas import (
    CAMERA_LOAD_SCHEMA,
    MAX_CAMERA_ID_LENGTH,
    MAX_CAMERA_NAME_LENGTH,
)
from roadpulse.sources.store import Store
from roadpulse.sources.tables import VersionedTable


def validate_cameras(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `reason`: `null_field`, `too_long`, `already_stored`, `duplicate_id`, or null for rows to insert."""
    constraint_violation = F.expr(f"""
        CASE WHEN id IS NULL OR name IS NULL OR stream_url IS NULL THEN 'null_field'
             WHEN length(id) > {MAX_CAMERA_ID_LENGTH} OR length(name) > {MAX_CAMERA_NAME_LENGTH} THEN 'too_long'
        END""")
    return with_rejection_reason(
        incoming, existing, ["id"], "row_no", constraint_violation, "duplicate_id"
    )


def camera_reject_table(store: Store) -> VersionedTable:
    """Return the table of rows rejected by the latest load, with their rejection reasons."""
    return VersionedTable(
        store.spark,
        f"{store.path}/cctv_load_rejects",
        f"{CAMERA_LOAD_SCHEMA}, reason string",
        ["row_no"],
    )


def load_cameras(store: Store, incoming: DataFrame) -> None:
    """Insert valid rows with new IDs, setting `created_at` to the load time. Existing cameras are never updated."""
    validated = validate_cameras(incoming, store.cameras.read())
    camera_reject_table(store).replace(validated.where(F.col("reason").isNotNull()))
    new_cameras = validated.where(F.col("reason").isNull())
    if not new_cameras.isEmpty():
        store.cameras.append(
            new_cameras.withColumn("created_at", F.current_timestamp())
        )
