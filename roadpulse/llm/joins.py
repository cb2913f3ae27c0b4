"""Helpers for joining filter results back to documents, using only built-in DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import fits_broadcast
from roadpulse.operators.skew import MAX_SKEWED_GROUPS, MAX_SALTS
from roadpulse.scratch import materialize
from roadpulse.settings import IntSetting

# Target rows per salt within a group. Each extra salt replicates only one group row, so using many salts is cheap.
ROWS_PER_SALT = IntSetting("spark.roadpulse.llm.saltRows", 200)


def join_groups_salted(
    df: DataFrame, groups: DataFrame, key: str, size_col: str, spread: str = "doc_id"
) -> DataFrame:
    """Inner-join `df` to `groups` on a fixed-width `key`, salting skewed keys.

    `groups` has one row per key, with the group's row count in `size_col`. Large groups are salted by hashing the
    `spread` column. Only the keys of the largest groups are broadcast, up to `MAX_SKEWED_GROUPS`.
    """
    n_salts = F.least(F.ceil(F.col(size_col) / ROWS_PER_SALT.of(df)), F.lit(MAX_SALTS))
    skewed_groups = (
        groups.where(n_salts > 1)
        .orderBy(F.desc(size_col), key)
        .limit(MAX_SKEWED_GROUPS)
    )
    salted = df.join(
        F.broadcast(skewed_groups.select(key, n_salts.alias("_salts"))), key, "left"
    )
    salted = salted.withColumn(
        "_salt", F.pmod(F.xxhash64(spread), F.coalesce("_salts", F.lit(1)))
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups, [key, "_salt"]).drop("_salt", "_salts")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits within the broadcast limit. The size check means `df` is read twice."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _pack_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select the join key and pack the input columns into a struct to avoid collisions with internal column names."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def drop_rejected_rows(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` does not appear in the `key` column of `rejected`."""
    return (
        _pack_rows_with_key(docs, key)
        .join(broadcast_if_small(rejected.select("key")), "key", "left_anti")
        .select("row.*")
    )


def keep_one_row_per_key(docs: DataFrame, key: Column, flags: DataFrame) -> DataFrame:
    """Deduplicate `docs` by `key`, retaining only keys marked as kept in `flags` (`key`, `kept`; one per input row)."""
    key_stats = flags.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys = materialize(key_stats.where("NOT kept OR n_rows > 1"))
    unique_rows = drop_rejected_rows(docs, key, affected_keys)
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicates = _pack_rows_with_key(docs, key).join(
        broadcast_if_small(duplicate_keys), "key", "left_semi"
    )
    return unique_rows.union(
        duplicates.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
