import random
import re
from collections import Counter

import pytest

from roadpulse.llm.quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(["a ", "b ", "a\n", "#"], k=n % 40)) for n in range(300)),
    ]
    expected = [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, texts)).select("doc_id", *METRIC_COLUMNS),
        expected,
    )


def test_metric_exactly_at_threshold_passes(spark):
    repeated_text = f"{prose(1, 5)} between {prose(1, 5)}"
    texts = [
        prose(2, 10),
        prose(2, 9),
        f"{repeated_text} {prose(3, 39)}",
        f"{repeated_text} {prose(3, 38)}",
    ]
    results = evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.base_failed for row in results] == [False, True, False, True]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_rejects_entire_low_quality_host_but_not_small_sample_host(request, session):
    host_stats = {f"site{n}.example": (2 + n % 3, 40) for n in range(30)}
    host_stats |= {"spam.example": (32, 40), "small.example": (2, 3), None: (9, 10)}
    pages = [
        (host, page < n_failures)
        for host, (n_failures, n_pages) in host_stats.items()
        for page in range(n_pages)
    ]
    rows = [
        make_document(
            doc_id,
            "junk" if is_low_quality else prose(doc_id),
            host and f"https://WWW.{host}:8080/{doc_id}",
        )
        for doc_id, (host, is_low_quality) in enumerate(pages)
    ]
    results = evaluate_quality(
        request.getfixturevalue(session).createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if row.host_rejected} == {"spam.example"}
    assert {row.host for row in results if row.kept} == set(host_stats) - {
        "spam.example"
    }
    assert (
        0.1
        < next(row.host_failure_rate for row in results if row.host == "small.example")
        < 0.5
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randint(5, 80) for _ in range(3000)]
    failure_rates = [rng.betavariate(2, 8) for _ in sizes]
    host_stats = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in zip(sizes, failure_rates)
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_stats, "host_docs bigint, host_failures bigint")
    )
    assert prior == pytest.approx((2, 8), rel=0.12)


def test_drop_low_quality_preserves_columns_duplicates_and_null_ids(spark):
    valid_rows = [
        make_document(1, prose(1)),
        make_document(1, prose(1)),
        make_document(None, prose(2)),
        make_document(3, prose(3), None, None),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        for rows in (
            [*valid_rows, make_document(None, "short"), make_document(1, None)],
            valid_rows,
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, expected_df)
