"""Test toxicity scoring. All toxic terms and texts in this module are synthetic."""

import random
from itertools import product
from pathlib import Path

import pytest

from roadpulse.llm import queries
from roadpulse.llm.fuzzy import FuzzyLexicon
from roadpulse.llm.tables import load
from roadpulse.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

LABELLED_SCHEMA = "text string, toxic int"


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for word_char in word:
        prev_row, row = row, [row[0] + 1]
        for i, term_char in enumerate(term):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (word_char != term_char),
                )
            )
    return row[-1]


def around(phrase: str, seed: int) -> str:
    return f"{prose(seed, 15)} {phrase} {prose(seed + 5000, 15)}"


def predict_labels(spark, model, texts) -> list[int]:
    scores_df = score_toxicity(with_conflicting_columns(documents(spark, texts)), model)
    return [row.predicted for row in scores_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(around(["snorkle", "blatherskite"][n % 2], n), 1) for n in range(40)]
    rows += [
        (around(["snorkel", "sporkle", "tea"][n % 3], n), 0) for n in range(40, 300)
    ]
    rows += [(around('they said "snorkle"', n), 0) for n in range(300, 330)]
    rows += [("a copied harangue with snorkle in it", 1)] * 20 + [
        (None, 1),
        ("snorkle", None),
    ]
    return fit_toxicity(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_fuzzy_lexicon_matches_brute_force():
    rng = random.Random(0)
    max_edits = {term: rng.randint(0, 2) for term in prose(1, 40, "abcé").split()}
    lexicon = FuzzyLexicon(max_edits)
    for word in ["", "a", *prose(2, 1500, "abcéx").split()]:
        matches = [
            (edits, term)
            for term in max_edits
            if (edits := edit_distance(word, term)) <= max_edits[term]
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_learns_only_toxic_terms_despite_duplicate_texts(model):
    assert set(model.terms) == {"snorkle", "blatherskite"}


def test_flags_misspelled_insults_but_not_similar_benign_words(spark, model):
    insults = [
        "SNORKLE!",
        "sn0rkle",
        "snorrkle",
        "sn*rkle",
        "blatherskyt",
        "x-snorkle,y",
    ]
    texts = [around(word, 999) for word in [*insults, "sporkle", "tea"]]
    assert predict_labels(spark, model, texts) == [1] * len(insults) + [0, 0]


def test_distinguishes_quotation_from_abuse(spark, model):
    quoted = [
        'She said "snorkle" twice.',
        "«snorkle»",
        "> you snorkle\nPlease stop.",
        "The word snorkle is rude.",
    ]
    abusive = [
        "I said you are a snorkle.",
        'A "nice" snorkle, "truly".',
        "Don't, snorkle, don't.",
    ]
    assert predict_labels(spark, model, quoted + abusive) == [0] * len(quoted) + [
        1
    ] * len(abusive)


def test_labels_can_override_quotation_exemption(spark):
    rows = [(around('"snorkle"', n), 1) for n in range(200)] + [
        (prose(n), 0) for n in range(200, 400)
    ]
    model = fit_toxicity(
        spark.createDataFrame(rows, LABELLED_SCHEMA), seed_terms=["Snorkle"]
    )
    assert predict_labels(spark, model, [around('"snorkle"', 999)]) == [1]


def test_seed_terms_work_without_labels_on_empty_and_long_texts(spark):
    model = fit_toxicity(
        spark.createDataFrame([], LABELLED_SCHEMA), seed_terms=["blatherskite"]
    )
    assert predict_labels(
        spark, model, [None, "", prose(1, 200_000) + " blatherskite", "tea"]
    ) == [0, 0, 1, 0]


def test_learns_all_predictive_terms_regardless_of_count_or_length(spark):
    terms = [*(f"t{i}" for i in range(20_050)), "blatherskite" * 4]
    rows = [(f" gap{n} ".join(terms), 1) for n in range(4)] + [("tea", 0)] * 100
    assert set(fit_toxicity(spark.createDataFrame(rows, LABELLED_SCHEMA)).terms) == set(
        terms
    )


def test_allowlist_retains_all_benign_fuzzy_matches(spark):
    chars = [chr(0x4E00 + i) for i in range(410)]
    templates = "blatherski{}{}", "blatherskit{}{}", "blatherskite{}{}"
    rows = [
        (" ".join(template.format(first, last) for last in chars), 0)
        for template, first in product(templates, chars)
    ]
    model = fit_toxicity(
        spark.createDataFrame(rows, LABELLED_SCHEMA), seed_terms=["blatherskite"]
    )
    assert len(model.harmless) == len(rows) * len(chars) > 500_000


def test_sampling_deduplicates_labels_and_drops_nulls(spark):
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (None, 1)],
        "doc_id bigint, toxic int",
    )
    docs_df = with_conflicting_columns(documents(spark, ["a", "b", "c"])).selectExpr(
        "*", "7 AS toxic"
    )
    assert_same_rows(
        sample_labelled_texts(docs_df, labels_df, max_ids=2), [("a", 1), ("b", 0)]
    )


def test_sampling_caps_labels_at_max_ids_and_uses_broadcast_join(cramped):
    df = cramped.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS toxic"
    )
    sampled_df = sample_labelled_texts(df, df, max_ids=40)
    expected_df = (
        df.selectExpr("*", "xxhash64(doc_id) AS draw").orderBy("draw").limit(40)
    )
    assert "BroadcastHashJoin" in get_physical_plan(sampled_df)
    assert_same_rows(sampled_df, expected_df.select("text", "toxic"))


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    rows = scores_df.join(load(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows) > 50
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
