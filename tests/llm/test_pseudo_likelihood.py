import random

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm.pseudo_likelihood import (
    MaskedModel,
    fit_masked_model,
    score_documents,
)
from roadpulse.llm.tables import is_held_out, load
from roadpulse.llm.window_network import Vocabulary, WindowNetwork, tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

WORDS = [f"w{i}" for i in range(1500)]


@pytest.fixture
def network():
    vocabulary = Vocabulary(
        WORDS,
        [3000 // (rank + 1) for rank in range(len(WORDS))],
        other_count=9,
        other_kinds=4,
    )
    initial_weights = WindowNetwork(vocabulary).weights
    return WindowNetwork(
        vocabulary,
        initial_weights + np.random.default_rng(0).normal(0, 0.3, len(initial_weights)),
    )


def test_masked_token_probabilities_sum_to_one(network):
    candidates = [*WORDS, *(f"unknown{i}" for i in range(5))]
    log_probs = network.log_probabilities(
        tokenize(pa.array([f"w3 w900 {word} w7" for word in candidates]))
    )[2::4]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_limited_to_same_document(network):
    texts = ["w1 w2 w3", "w9 w2 w3", "w1 w2 w9", "w1 w2 w3"]
    baseline, left_changed, right_changed, repeated = network.log_probabilities(
        tokenize(pa.array(texts))
    )[1::3]
    assert len({baseline, left_changed, right_changed}) == 3
    assert repeated == pytest.approx(baseline)


def test_gradients_match_finite_differences(network):
    tokens = tokenize(pa.array([" ".join(random.Random(0).choices(WORDS, k=50))]))
    dense_grads, context_ids, input_grads = network.gradients(
        *network.vocabulary.stream(tokens)
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(
        embedding_grads, context_ids.ravel(), input_grads.reshape(context_ids.size, -1)
    )
    step = np.random.default_rng(1).normal(0, 1e-6, len(network.weights))
    network_minus, network_plus = (
        WindowNetwork(network.vocabulary, network.weights + sign * step)
        for sign in (-1, 1)
    )
    central_difference = (
        network_minus.log_probabilities(tokens) - network_plus.log_probabilities(tokens)
    ).sum() / 2
    assert central_difference == pytest.approx(
        np.concatenate([embedding_grads, dense_grads], axis=None) @ step, rel=1e-4
    )


def test_training_learns_word_order(spark):
    def make_word_sequence(start: int) -> list[str]:
        return [WORDS[(start + offset) % 40] for offset in range(200)]

    model = fit_masked_model(
        documents(
            spark, [" ".join(make_word_sequence(start)) for start in range(2000)]
        ).coalesce(2)
    )
    texts = [
        " ".join(make_word_sequence(7)),
        " ".join(random.Random(0).sample(make_word_sequence(7), 200)),
    ]
    ordered, shuffled = (
        score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert ordered.pseudo_perplexity < 3 < 30 < shuffled.pseudo_perplexity


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs_df = load(spark, sample_dir, "documents")
    model = fit_masked_model(docs_df.where(~is_held_out()))
    unigram_model = MaskedModel(
        model.vocabulary, WindowNetwork(model.vocabulary).weights
    )
    trained_score, baseline_score = (
        score_documents(docs_df.where(is_held_out()), scorer)
        .selectExpr("sum(log_likelihood) / sum(n_tokens)")
        .first()[0]
        for scorer in (model, unigram_model)
    )
    assert trained_score > baseline_score + 0.1


def test_edge_case_texts_have_well_defined_scores(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = (
        score_documents(docs_df, fit_masked_model(docs_df, vocabulary_size=100))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[1:] for row in rows[:3]] == [(0, 0.0, None)] * 3
    assert [row.n_tokens for row in rows] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]
    assert all(-np.inf < row.log_likelihood < 0 for row in rows[3:])
    assert rows[3].log_likelihood == pytest.approx(rows[4].log_likelihood)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_untrained_model_scores_each_word_by_unigram_frequency(request, session):
    spark = request.getfixturevalue(session)
    counts = {"the": 40, "of": 30, "heron": 20, "x" * 100: 7, "égret": 3, "ibis": 1}
    corpus_df = documents(spark, [f"{word} " * n for word, n in counts.items()])
    untrained_model = fit_masked_model(corpus_df, vocabulary_size=2, epochs=0)
    rows = [
        *enumerate([*counts, "unseen"]),
        (2, "heron"),
        (2, "ibis the ibis"),
        (None, "heron of égret"),
        (None, ""),
    ]
    scores = score_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string"), untrained_model
    ).collect()
    total = sum(counts.values()) + 0.5
    expected = [
        (doc_id, sum(np.log(counts.get(word, 0.5) / total) for word in text.split()))
        for doc_id, text in rows
    ]
    assert [
        (row.doc_id, row.log_likelihood)
        for row in sorted(scores, key=lambda row: row.log_likelihood)
    ] == [
        (doc_id, pytest.approx(score, rel=1e-5))
        for doc_id, score in sorted(expected, key=lambda pair: pair[1])
    ]


def test_rare_words_are_distinguishable_as_context(spark):
    corpus_df = documents(
        spark, ["heron wades wades", "swift flies flies"] * 100_000
    ).coalesce(1)
    model = fit_masked_model(corpus_df, vocabulary_size=2)
    texts = [
        "heron wades wades",
        "swift wades wades",
        "swift flies flies",
        "heron flies flies",
    ]
    scores = [
        row.log_likelihood
        for row in score_documents(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > scores[1] and scores[2] > scores[3]
