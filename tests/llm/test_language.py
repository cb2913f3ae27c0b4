from roadpulse.llm import queries
from roadpulse.llm.language import fit_languages, identify_languages
from roadpulse.llm.tables import load
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic languages that reuse real language codes. The first three alphabets differ by one letter.
ALPHABETS = {
    "da": "aeklnrstø",
    "no": "aeklnrstå",
    "sv": "aeklnrstö",
    "ru": "абвгдеклм",
    "made-up": "xyzwq",
}


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.language_id(spark, sample_dir).where("held_out")
    rows = predictions.join(load(spark, sample_dir, "documents"), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 100
    assert all(0 <= row.score <= 1 for row in rows)


def test_distinguishes_languages_within_same_family(spark):
    languages = [*ALPHABETS] * 60
    rows = [
        make_document(n, prose(n, 40, ALPHABETS[lang]), lang=lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None,) * 5,
        make_document(900, "123", lang="digits"),
        make_document(901, "no label", lang=None),
    ]
    model = fit_languages(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        examples_per_language=30,
    )
    assert model.family.options == ["germanic", "made-up", "slavic"]
    assert model.within["germanic"].weights.shape[1] == 3

    for seed, (language, alphabet) in enumerate([*ALPHABETS.items()] * 10, start=1000):
        assert model.predict(prose(seed, 40, alphabet))[0] == language
    mixed_language_text = (
        prose(1, 2000, ALPHABETS["ru"]) + " " + prose(2, 300_000, ALPHABETS["sv"])
    )
    docs = with_conflicting_columns(
        documents(spark, [mixed_language_text, None, "", "12 !? 🦜"])
    )
    predictions = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "score > 0.5", "family"
    )
    assert_same_rows(
        predictions,
        [(0, "sv", True, "germanic"), *((n, "und", False, None) for n in (1, 2, 3))],
    )


def test_fit_handles_single_language_and_empty_input(spark):
    docs = documents(spark, ["some words"])
    assert fit_languages(docs).predict("другие") == ("en", 1.0, "germanic")
    assert fit_languages(docs.limit(0)).predict("some words") == ("und", 0.0, None)
