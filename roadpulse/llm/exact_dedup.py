"""Exact deduplication against a persistent index of text digests, using only built-in DataFrame operations.

The index is a Parquet table, bucketed and sorted by digest. New data is repartitioned to match those buckets for a
sort-merge join, so the index itself is never shuffled or rewritten, regardless of its size.
"""

import hashlib
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.joins import join_groups_salted, keep_one_row_per_key
from roadpulse.scratch import materialize, scratch_path
from roadpulse.sources.files import child_names, make_folder, glob_paths

_BUCKET_LAYOUT_PREFIX = "buckets-"


def text_digest() -> Column:
    """Return the SHA-256 digest of `text` after lowercasing ASCII letters. Null is treated as an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.unhex(F.sha2(lowercased, 256))


class DigestIndex:
    """A persistent index mapping each text's `digest` to the `keep_id` of its canonical document.

    The index is stored at `path`, or in a scratch directory. A new index has `buckets` buckets, defaulting to the
    session's shuffle partition count. The count is encoded in the directory name so later sessions can reopen it.
    Exiting a `with` block drops the table from the catalog but keeps its data files.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        path = path or scratch_path(spark, "digests")
        bucket_counts = [
            int(name.removeprefix(_BUCKET_LAYOUT_PREFIX))
            for name in child_names(spark, path)
            if name.startswith(_BUCKET_LAYOUT_PREFIX)
        ]
        self.buckets = (
            bucket_counts[0]
            if bucket_counts
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        make_folder(spark, f"{path}/{_BUCKET_LAYOUT_PREFIX}{self.buckets}")
        [location] = glob_paths(spark, f"{path}/{_BUCKET_LAYOUT_PREFIX}{self.buckets}")
        self.spark = spark
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def _in_buckets(self, groups: DataFrame) -> DataFrame:
        return groups.repartition(self.buckets, "digest")

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return the rows of `groups` (one per `digest`) missing from the index, using a sort-merge anti-join."""
        return self._in_buckets(groups).join(self.entries(), "digest", "left_anti")

    def append(self, groups: DataFrame) -> None:
        """Insert the rows of `groups` (`digest`, `keep_id`) that are not yet indexed. This is idempotent."""
        self.unseen(groups).select("digest", "keep_id").write.insertInto(self.table)

    def with_keepers(self, groups: DataFrame) -> DataFrame:
        """Inner-join `groups` to the index to look up the `keep_id` for each digest.

        A write also commits files left by a killed write, so a digest can appear twice. The larger id is used.
        """
        bucketed = self._in_buckets(groups.drop("keep_id"))
        return (
            bucketed.join(self.entries(), "digest")
            .groupBy(bucketed.columns)
            .agg(F.max("keep_id").alias("keep_id"))
        )

    def rewritten(self, path: str, buckets: int) -> "DigestIndex":
        """Compact and rebucket the index into a copy in the new directory `path`, with one file per bucket."""
        if child_names(self.spark, path):
            raise ValueError(f"{path} is not empty")
        new_index = DigestIndex(self.spark, path, buckets)
        new_index.append(
            self.entries().groupBy("digest").agg(F.max("keep_id").alias("keep_id"))
        )
        return new_index


def flag_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the digests of `docs` (`doc_id`, `text`) to `index` and identify the canonical document for each row.

    Returns `doc_id`, `keep_id`, `group_size` (matching texts in `docs`), `kept` and `text_sha256`. An already indexed
    text keeps its canonical document. Otherwise the largest id is chosen, or null if all ids are null. Null and empty
    texts are treated as equal, and long texts are hashed in full. Duplicate rows are each counted and get the same
    result, and the call is idempotent. Other columns are ignored. Empty input returns no rows.
    """
    digests = materialize(
        docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Stop Spark from pushing the anti-join below the aggregation, which would shuffle all copies of a text to one task.
    groups = materialize(groups)
    index.append(groups)
    groups = materialize(index.with_keepers(groups))
    return join_groups_salted(digests, groups, "digest", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one copy of each row of `docs` that `flag_exact_duplicates` marks as kept, preserving all columns."""
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")
    )
    flagged = flag_exact_duplicates(docs, index).withColumn(
        "key", F.struct("doc_id", F.unhex("text_sha256").alias("digest"))
    )
    return keep_one_row_per_key(docs, key, flagged)
