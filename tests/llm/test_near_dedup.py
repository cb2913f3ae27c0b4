from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import near_dedup
from roadpulse.llm.batches import rebatch_by_key
from roadpulse.llm.minhash import SimilarityConfig
from roadpulse.llm.near_dedup import drop_near_duplicates, flag_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def deduplicate_brute_force(texts, width: int) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if intersection_size and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set(near_dedup.BLOCK_DOCS.key, "4")
    return session


@pytest.mark.parametrize("width", [2, 5])
@pytest.mark.parametrize("session", ["spark", "small_blocks"])
def test_clusters_match_brute_force(request, session, width):
    variants = [
        apply_random_edits(prose(5, 150), seed % 14, seed) for seed in range(150)
    ]
    overlapping_texts = [
        " ".join(prose(6, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and more",
        *variants,
        *overlapping_texts[::-1],
        *(prose(seed) for seed in range(10, 40)),
    ]
    flagged_df = flag_near_duplicates(
        documents(request.getfixturevalue(session), texts), SimilarityConfig(width)
    )
    assert_same_rows(flagged_df, deduplicate_brute_force(texts, width))


def test_finds_duplicate_pairs_in_oversized_buckets(small_blocks):
    """With one hash per band, LSH buckets fill with texts that share a passage but are not near duplicates."""
    texts = [
        f"{prose(0, 100)} {prose(1 + n // 2, 25)} {prose(100 + n, 10)}"
        for n in range(80)
    ]
    flagged_df = flag_near_duplicates(
        documents(small_blocks, texts), SimilarityConfig(2, bands=12, band_rows=1)
    )
    assert_same_rows(flagged_df, deduplicate_brute_force(texts, 2))
    assert flagged_df.where("kept").count() == 40


def test_similarity_threshold_is_inclusive(spark):
    words = prose(1, 102).split()
    other_words = prose(2, 102).split()
    texts = [
        " ".join(part)
        for part in (words[:81], words[:101], other_words[:81], other_words)
    ]
    flagged_df = flag_near_duplicates(documents(spark, texts), SimilarityConfig(2))
    assert_same_rows(
        flagged_df,
        [(0, 80, 0, True), (1, 100, 0, False), (2, 80, 2, True), (3, 101, 3, True)],
    )


def test_candidate_count_scales_linearly_with_cluster_size(small_blocks, monkeypatch):
    candidate_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, *args: candidate_counts.append(df.count())
        or original_links(df, *args),
    )
    texts = [apply_random_edits(prose(5, 150), 1, seed) for seed in range(600)]
    assert (
        flag_near_duplicates(documents(small_blocks, texts), SimilarityConfig(2))
        .where("kept")
        .count()
        == 1
    )
    assert sum(candidate_counts) <= 2 * len(texts) * SimilarityConfig().bands


def test_sequential_pruning_keeps_only_similar_pairs():
    similarity = SimilarityConfig()
    rng = np.random.default_rng(0)

    def count_retained_pairs(intersection_size: int) -> int:
        unions = rng.integers(2**63, size=(1000, 100), dtype=np.uint64)
        shingle_sets = [
            part
            for union in unions
            for part in (
                union[: 50 + intersection_size // 2],
                union[50 - intersection_size // 2 :],
            )
        ]
        signatures = np.array(
            [list(similarity.signature(shingles)) for shingles in shingle_sets],
            np.uint8,
        )
        return len(
            similarity.prune(signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2))[
                0
            ]
        )

    assert (count_retained_pairs(80), count_retained_pairs(50)) == (1000, 0)


def test_rebatch_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4], [4, 4])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1],
        [2, 2, 2],
        [3],
        [4, 4, 4],
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    retained_rows = [
        make_document(1, text),
        make_document(None, text),
        make_document(3, None),
        make_document(4, ""),
        make_document(5, prose(2)),
    ]
    duplicate_rows = [
        make_document(1, text),
        make_document(2, apply_random_edits(text, 1, 0)),
    ]
    docs, expected = (
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        for rows in (retained_rows + duplicate_rows, retained_rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, expected)


def test_duplicate_ids_do_not_cause_join_fan_out(spark, monkeypatch):
    texts = [prose(seed, 200) for seed in range(30)]
    rows = [make_document(1, text) for text in texts] + [
        make_document(2, texts[0] + " more")
    ] * 500
    rows += [make_document(3 + i, text + " too") for i, text in enumerate(texts)]
    fetched_counts = []
    original_in_batches = near_dedup.in_batches

    def spy_in_batches(df, *args):
        if {"tile", "text"} <= set(df.columns):
            fetched_counts.append(df.count())
        return original_in_batches(df, *args)

    monkeypatch.setattr(near_dedup, "in_batches", spy_in_batches)
    flagged_rows = flag_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    assert [row.component_id for row in flagged_rows] == [1] * len(rows)
    assert 0 < sum(fetched_counts) < 100
