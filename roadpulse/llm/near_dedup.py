"""Near-duplicate detection using MinHash LSH candidates, Bayesian pruning and exact Jaccard verification.

Candidate pairs are never materialized. Each LSH bucket is split into blocks of bounded size, and a task processes
one *tile* at a time: a block compared with itself or with another block. Tasks emit only edges that merge two
components. The first pass compares within blocks, which has a constant cost per document and already connects large
duplicate clusters. The second pass compares across blocks, but only for members outside their bucket's largest
component. Together, the passes test every pair that shares a bucket and is not already connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    select_id_and_text,
    in_batches,
    slice_text_batches,
    rebatch_by_key,
)
from roadpulse.llm.joins import (
    broadcast_if_small,
    join_groups_salted,
    keep_one_row_per_key,
)
from roadpulse.llm.minhash import SimilarityConfig
from roadpulse.operators.components import connected_components
from roadpulse.scratch import materialize
from roadpulse.settings import IntSetting

# Upper bounds on the average number of documents and shingles per block. They affect the plan, never the result.
BLOCK_DOCS = IntSetting("spark.roadpulse.llm.blockDocs", 256)
BLOCK_SHINGLES = IntSetting("spark.roadpulse.llm.blockShingles", 1_000_000)

# `doc_id` is not necessarily unique, so the join key for texts also includes the text hash.
_TEXT_KEY = ["doc_id", "text_hash"]
_SKETCH = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, signature binary"
_SEAT = [
    "tile",
    "bucket",
    "is_split",
    "block",
    *_TEXT_KEY,
    "component",
    "n_shingles",
    "signature",
]


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": pa.array(map(similarity.signature, shingle_sets), pa.binary()),
        }
        yield pa.record_batch(columns)


def _generate_candidate_pairs(
    similarity: SimilarityConfig, seats: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs within each tile that pass signature pruning, in order of increasing row offset.

    `seats` holds the document-to-tile assignments. A pair that shares several bands is tested in the first of them.
    In a split bucket it is also tested in the second, whose different block assignment connects the first band's blocks.
    """
    tile, bucket, is_split, block, component, sizes = (
        seats[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "bucket", "is_split", "block", "component", "n_shingles")
    )
    signatures = np.frombuffer(
        b"".join(seats["signature"].to_pylist()), np.uint8
    ).reshape(len(seats), -1)
    buckets = similarity.buckets(signatures)
    tile_start = np.searchsorted(tile, tile)
    tile_end = np.searchsorted(tile, tile, side="right")
    is_single_block = block[tile_start] == block[tile_end - 1]
    active_rows = np.arange(len(seats))
    for offset in range(1, int((tile_end - tile_start).max())):
        active_rows = active_rows[active_rows + offset < tile_end[active_rows]]
        left, right = active_rows, active_rows + offset
        is_eligible = (component[left] != component[right]) & (
            is_single_block[left] | (block[left] != block[right])
        )
        left = left[is_eligible & similarity.sizes_allow(sizes[left], sizes[right])]
        left_buckets = buckets[left]
        n_prior_matches = (
            (left_buckets == buckets[left + offset])
            & (left_buckets < bucket[left, None])
        ).sum(axis=1)
        left = left[n_prior_matches <= is_split[left]]
        yield similarity.prune(signatures, left, left + offset)


def _filter_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to at least one candidate pair after pruning."""
    for batch in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _generate_candidate_pairs(similarity, batch):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate)


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node, node)) != node:
        parents[node] = node = parents.get(parent, parent)
    return node


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check the exact Jaccard similarity of candidate pairs that are not yet connected, and yield the new edges."""
    for batch in rebatch_by_key(slice_text_batches(batches), "tile"):
        shingle_sets = [
            shingles
            for chunk in slice_text_batches([batch])
            for shingles in similarity.shingle_sets(chunk["text"])
        ]
        components = batch["component"].to_pylist()
        parents = {}
        for left_indices, right_indices in _generate_candidate_pairs(similarity, batch):
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                roots = _find_root(parents, components[left]), _find_root(
                    parents, components[right]
                )
                if roots[0] != roots[1] and similarity.holds(
                    shingle_sets[left], shingle_sets[right]
                ):
                    parents[max(roots)] = min(roots)
        yield pa.record_batch(
            {
                "one": pa.array(parents.keys(), "int64"),
                "other": pa.array(parents.values(), "int64"),
            }
        )


def _links(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges for the tile assignments in `seats`. Texts are joined only to rows that pass pruning."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "block")

    seats = seats.select(_SEAT)
    candidates = materialize(
        in_batches(
            partition_by_tile(seats),
            partial(_filter_candidates, similarity),
            seats.schema,
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    with_texts = partition_by_tile(
        candidates.join(candidate_texts.dropDuplicates(_TEXT_KEY), _TEXT_KEY)
    )
    return materialize(
        in_batches(
            with_texts,
            partial(_verify_candidate_pairs, similarity),
            "one bigint, other bigint",
        )
    )


def _required_block_count(df: DataFrame, n_docs: Column, n_shingles: Column) -> Column:
    blocks_for_shingles = F.least(F.ceil(n_shingles / BLOCK_SHINGLES.of(df)), n_docs)
    return F.greatest(F.ceil(n_docs / BLOCK_DOCS.of(df)), blocks_for_shingles)


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "set_no"), n_blocks_col)


def _get_bucket_members(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per (`bucket`, `set_no`) for buckets with multiple members, along with the bucket's `n_blocks`."""
    members = distinct_sets.select(
        "set_no", "n_shingles", F.explode(similarity.bucket_column()).alias("bucket")
    )
    n_blocks = _required_block_count(members, F.count("*"), F.sum("n_shingles"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"), n_blocks.alias("n_blocks")
    )
    shared_buckets = materialize(buckets.where("n_members > 1"))
    return materialize(
        join_groups_salted(
            members, shared_buckets, "bucket", "n_members", spread="set_no"
        )
    )


def _assign_tiles_within_blocks(members: DataFrame) -> DataFrame:
    assigned = members.withColumns(
        {"block": _assign_block("n_blocks"), "is_split": F.col("n_blocks") > 1}
    )
    return assigned.withColumns(
        {"tile": F.xxhash64("bucket", "block"), "component": F.col("doc_id")}
    )


def _assign_tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Assign members outside a bucket's largest `component` to its first blocks, and pair those with every block."""
    size_aggs = F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles")
    groups = members.groupBy("bucket", "component").agg(*size_aggs)
    largest = F.max(F.struct("docs", "shingles", "component")).alias("largest")
    buckets = groups.groupBy("bucket").agg(
        largest, F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles")
    )
    mixed_buckets = buckets.where("docs > largest.docs").select(
        "bucket",
        "docs",
        F.col("largest.component").alias("majority"),
        _required_block_count(
            members,
            F.expr("docs - largest.docs"),
            F.expr("shingles - largest.shingles"),
        ).alias("n_outside"),
        _required_block_count(
            members, F.col("largest.docs"), F.col("largest.shingles")
        ).alias("n_inside"),
    )
    in_largest = F.col("component") == F.col("majority")
    n_outside = F.col("n_outside")
    assigned = join_groups_salted(
        members, materialize(mixed_buckets), "bucket", "docs", spread="set_no"
    )
    assigned = assigned.withColumn(
        "block",
        F.when(in_largest, n_outside + _assign_block("n_inside")).otherwise(
            _assign_block("n_outside")
        ),
    )
    n_partners = F.when(in_largest, n_outside).otherwise(n_outside + F.col("n_inside"))
    assigned = assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assigned.withColumns({"tile": tile, "is_split": F.lit(False)})


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.withColumn("scope", F.lit(0).cast("bigint"))
    )
    return components.selectExpr("node AS doc_id", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster near-duplicate shingle sets and add each set's connected `component` id."""
    members = _get_bucket_members(distinct_sets, similarity)
    signatures = distinct_sets.select("set_no", *_TEXT_KEY, "signature")
    components = _find_components(
        _links(
            _assign_tiles_within_blocks(members.join(signatures, "set_no")),
            texts,
            similarity,
        )
    )
    split_bucket_members = members.where("n_blocks > 1")
    if not split_bucket_members.isEmpty():
        initial_components = _with_component(distinct_sets, components).select(
            "set_no", "component"
        )
        assigned = _assign_tiles_across_blocks(
            split_bucket_members.join(initial_components, "set_no")
        )
        new_edges = _links(assigned.join(signatures, "set_no"), texts, similarity)
        if not new_edges.isEmpty():
            components = _find_components(new_edges.union(components))
    return _with_component(distinct_sets, components)


def flag_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the row's near-duplicate cluster, and `kept` is true for that id. The threshold
    is inclusive. Null and empty texts have no shingles; like rows with a null id, they are never matched and are kept.
    Long texts are not truncated. Rows sharing an id are treated as one document, and each gets its `component_id` and
    `kept`. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize(
        in_batches(texts, partial(_compute_signatures, similarity), _SKETCH)
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    # Deduplicate identical shingle sets before the search, keeping the document with the smallest id.
    by_shingle_set = sketches.where(is_eligible).groupBy(
        "set_digest", "n_shingles", "signature"
    )
    first_doc_aggs = F.min("doc_id").alias("doc_id"), F.min_by(
        "text_hash", "doc_id"
    ).alias("text_hash")
    distinct_sets = by_shingle_set.agg(*first_doc_aggs, F.count("*").alias("n_copies"))
    distinct_sets = materialize(
        distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
    )
    clusters = _cluster_shingle_sets(distinct_sets, texts, similarity).select(
        "set_digest", "n_copies", "component"
    )

    eligible_docs = sketches.where(is_eligible).drop("signature")
    clustered_docs = join_groups_salted(
        eligible_docs, materialize(clusters), "set_digest", "n_copies"
    )
    flags = clustered_docs.selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )
    flags = flags.union(
        sketches.where(~is_eligible).select("doc_id", "n_shingles", "doc_id")
    )
    return flags.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `flag_near_duplicates` marks as kept, with all columns, deduplicated by id."""
    flags = (
        flag_near_duplicates(docs, similarity)
        .where("doc_id IS NOT NULL")
        .withColumnRenamed("doc_id", "key")
    )
    return keep_one_row_per_key(docs, F.col("doc_id").cast("bigint"), flags)
