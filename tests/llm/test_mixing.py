import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.mixing import MixtureConfig, mix_sources, select_mixed_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SOURCES = ["huge"] * 3000 + ["middling"] * 500 + ["tiny"] * 40 + [None] * 100
ROWS = [
    make_document(doc_id, "w " * (5 + doc_id % 11), source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = {
    source: sum(len(row[1].split()) for row in ROWS if row[3] == source)
    for source in set(SOURCES)
}
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def weights(exponent: float) -> dict:
    return {
        source: n**exponent
        / sum(count**exponent for count in TOKENS_BY_SOURCE.values())
        for source, n in TOKENS_BY_SOURCE.items()
    }


def entropy(distribution: dict) -> float:
    return -sum(p * math.log(p, len(distribution)) for p in distribution.values())


def run_mix_sources(spark, **settings):
    return mix_sources(
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA), MixtureConfig(**settings)
    ).collect()


@pytest.fixture(scope="module")
def flattened(spark):
    return run_mix_sources(spark, target_entropy=0.9, max_epochs=100, budget=1.0)


def test_mixture_meets_target_entropy_and_source_quotas(flattened):
    [exponent] = {row.exponent for row in flattened}
    assert 0.9 <= entropy(weights(exponent)) < 0.9 + 1e-5
    for source, weight in weights(exponent).items():
        source_rows = [row for row in flattened if row.source == source]
        assert source_rows[0].weight == pytest.approx(weight)
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            weight * TOTAL_TOKENS, abs=8
        )
        repeat_counts = Counter(row.doc_id for row in source_rows).values()
        assert (
            max(repeat_counts)
            == math.ceil(weight * TOTAL_TOKENS / TOKENS_BY_SOURCE[source])
            <= min(repeat_counts) + 1
        )


def test_blocks_are_reshuffled_each_epoch_and_sources_are_interleaved(flattened):
    ordered_rows = sorted(flattened, key=lambda row: row.position)
    first_epoch_blocks, second_epoch_blocks = (
        list(
            dict.fromkeys(
                row.block
                for row in ordered_rows
                if row.source == "tiny" and row.epoch == epoch
            )
        )
        for epoch in (0, 1)
    )
    assert first_epoch_blocks != second_epoch_blocks and sorted(
        first_epoch_blocks
    ) == sorted(second_epoch_blocks)
    first_half_counts, total_counts = (
        Counter(row.source for row in rows)
        for rows in (ordered_rows[: len(ordered_rows) // 2], ordered_rows)
    )
    assert all(
        0.3 < first_half_counts[source] / total_counts[source] < 0.7
        for source in total_counts
    )


def test_max_epochs_caps_upsampling(spark):
    rows = run_mix_sources(spark, target_entropy=1.0, max_epochs=2, budget=1.0)
    assert weights(rows[0].exponent)["tiny"] * TOTAL_TOKENS / TOKENS_BY_SOURCE[
        "tiny"
    ] == pytest.approx(2, rel=1e-5)
    assert max(Counter(row.doc_id for row in rows).values()) == 2


def test_mixture_depends_on_seed_not_physical_plan(spark, cramped):
    def sample_doc_ids(session, n_partitions, seed):
        docs = session.createDataFrame(ROWS, DOCUMENT_SCHEMA).repartition(n_partitions)
        return sorted(
            row.doc_id
            for row in select_mixed_rows(docs, MixtureConfig(seed=seed)).collect()
        )

    assert (
        sample_doc_ids(spark, 1, 0)
        == sample_doc_ids(cramped, 7, 0)
        != sample_doc_ids(spark, 1, 1)
    )


def test_mixing_balanced_corpus_preserves_rows_and_columns(spark):
    retained_rows = [
        make_document(1, "a b"),
        make_document(1, "a b"),
        make_document(None, "c"),
        make_document(3, prose(1, 200_000)),
    ]
    retained_rows += [
        make_document(doc_id, [None, ""][doc_id % 2]) for doc_id in range(10, 60)
    ]
    docs, expected = (
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        for rows in ([*retained_rows, make_document(5, "", "no tokens")], retained_rows)
    )
    assert_same_rows(select_mixed_rows(docs, MixtureConfig(budget=1.0)), expected)
    mixed_df = mix_sources(docs, MixtureConfig(budget=1.0), tokens=F.col("n_chars"))
    assert len(set(mixed_df.columns)) == len(mixed_df.columns)
    assert mixed_df.where(
        "n_tokens = coalesce(n_chars, 0) AND `a.b` = 'theirs' AND epoch = 0"
    ).count() == len(retained_rows)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=3, max_epochs=2)


def test_default_config_keeps_all_documents_from_balanced_sources(spark):
    docs = spark.createDataFrame(
        [make_document(doc_id, "a b c", f"s{doc_id % 4}") for doc_id in range(200)],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(select_mixed_rows(docs), docs)
