"""Two-stage language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The SVM for
two related languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    select_id_and_text,
    in_batches,
    share,
    slice_text_batches,
    sanitize_text,
)
from roadpulse.operators.ranking import top_per_key
from roadpulse.scratch import materialize

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

MAX_LANGUAGES = 1000
# At 64 KiB of weights per classifier, this keeps the broadcast model within 128 MiB.
MAX_CLASSIFIERS = 2048

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 4
_CHUNK_BYTES = 1 << 20
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SVM_COST = 4.0
_EPOCHS = 12
# Slope of the sigmoid that maps an SVM margin to a confidence. A margin of 1 gives 98%.
_SIGMOID_SLOPE = 4.0


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram indices and the square roots of their frequencies, forming a sparse unit vector."""
    letters = b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b"  "]
    )
    counts = np.zeros(_N_FEATURES, np.int64)
    for start in range(0, len(letters) - _LONGEST_NGRAM + 1, _CHUNK_BYTES):
        chunk = letters[start : start + _CHUNK_BYTES + _LONGEST_NGRAM - 1]
        longest_ngrams = np.ndarray(
            len(chunk) - _LONGEST_NGRAM + 1, "<u4", chunk, strides=1
        )
        ngrams = np.concatenate(
            [
                longest_ngrams & np.uint32(256**n - 1)
                for n in range(1, _LONGEST_NGRAM + 1)
            ]
        )
        counts += np.bincount(
            ngrams * _HASH_FACTOR >> np.uint32(32 - _FEATURE_BITS),
            minlength=_N_FEATURES,
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier over `options`, with one `weights` column per class pair. Positive margins favour the first class."""

    options: list[str]
    weights: np.ndarray

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its minimum margin, which also breaks ties."""
        if len(self.options) == 1:
            return self.options[0], 1.0
        margins = {label: [] for label in self.options}
        for (first, second), margin in zip(
            combinations(self.options, 2), (values @ self.weights[indices]).tolist()
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        best_label = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return best_label, float(
            0.5 + 0.5 * np.tanh(_SIGMOID_SLOPE / 2 * min(margins[best_label]))
        )


@dataclass(frozen=True)
class LanguageModel:
    family: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float, str | None]:
        if not self.within or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        features = ngram_features(text)
        family, family_confidence = self.family.decide(*features)
        language, confidence = self.within[family].decide(*features)
        return language, family_confidence * confidence, family


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        indices, values = zip(*map(ngram_features, batch["text"].to_pylist()))
        indices = pa.array([row.astype(np.int16) for row in indices])
        yield batch.drop_columns("text").append_column("slots", indices).append_column(
            "values", pa.array(values)
        )


def _sample_training_examples(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample and featurise up to `sample_size` texts per language, ranked in `position`."""
    labelled = labelled.select(
        F.col("lang").cast("string"),
        F.xxhash64("doc_id").alias("draw"),
        sanitize_text(),
    )
    lang_counts = (
        labelled.where("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    lang_counts = labelled.sparkSession.createDataFrame(
        lang_counts, "lang string, n_texts bigint"
    )
    # Prefilter to a slightly oversized sample to avoid featurising and shuffling the remaining texts.
    sampled = labelled.join(F.broadcast(lang_counts), "lang").where(
        F.pmod("draw", "n_texts") < 1.2 * sample_size + 20
    )
    schema = "lang string, draw bigint, slots array<smallint>, values array<float>"
    features = in_batches(
        sampled.where(F.col("text").rlike(r"\p{L}")).drop("n_texts"), _featurise, schema
    )
    return materialize(
        top_per_key(features, ["lang"], ["draw", F.xxhash64("values")], sample_size)
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM with hinge loss and balanced class weights, using dual coordinate descent."""
    examples = examples.sort_by([("lang", "ascending"), ("position", "ascending")])
    labels = examples["side"].to_numpy()
    indices = [row.values.to_numpy().astype(np.intp) for row in examples["slots"]]
    signed_values = [
        label * row.values.to_numpy() for label, row in zip(labels, examples["values"])
    ]
    upper_bounds = (
        _SVM_COST
        * len(labels)
        / (2 * np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0)))
    )
    weights = np.zeros(_N_FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            dual = min(
                max(duals[i] + 1 - weights[indices[i]] @ signed_values[i], 0.0),
                upper_bounds[i],
            )
            if dual != duals[i]:
                weights[indices[i]] += (dual - duals[i]) * signed_values[i]
                duals[i] = dual
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def _train_pairwise_svms(
    examples: DataFrame, pairs: list[tuple[list[str], list[str]]], n_per_class: int
) -> np.ndarray:
    """Return one weight column per pair of language groups, each trained in a task on `n_per_class` texts per class."""
    if len(pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(pairs)} machines are needed, over {MAX_CLASSIFIERS}; group the languages into families"
        )
    assignments = [
        (classifier_id, label, language, -(-n_per_class // len(group)))
        for classifier_id, groups in enumerate(pairs)
        for label, group in zip((1, -1), groups)
        for language in group
    ]
    assignments = examples.sparkSession.createDataFrame(
        assignments, "machine int, side int, lang string, quota int"
    )
    training_data = examples.join(F.broadcast(assignments), "lang").where(
        "position <= quota"
    )
    weights = np.zeros((_N_FEATURES, len(pairs)), np.float32)
    classifiers = training_data.groupBy("machine").applyInArrow(
        _train_svm, "machine int, weights binary"
    )
    for classifier_id, weight_bytes in classifiers.collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def fit_languages(
    labelled: DataFrame,
    examples_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model on up to `examples_per_language` full texts per language in `labelled` (`doc_id`, `text`, `lang`).

    Rows with no label or no letters are ignored. A language not listed in `families` is treated as its own family.
    """
    examples = _sample_training_examples(labelled, examples_per_language)
    lang_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages.split()
    }
    members: dict[str, list[str]] = {}
    for (language,) in sorted(examples.where("position = 1").select("lang").collect()):
        members.setdefault(lang_to_family.get(language, language), []).append(language)

    levels = [
        list(members.values()),
        *([[language] for language in group] for group in members.values()),
    ]
    level_pairs = [list(combinations(groups, 2)) for groups in levels]
    weights = _train_pairwise_svms(
        examples,
        [pair for pairs in level_pairs for pair in pairs],
        examples_per_language,
    )
    family_weights, *lang_weights = map(
        np.ascontiguousarray,
        np.hsplit(weights, np.cumsum([len(pairs) for pairs in level_pairs])[:-1]),
    )
    classifiers = {
        family: OneVsOneClassifier(group, columns)
        for (family, group), columns in zip(members.items(), lang_weights)
    }
    return LanguageModel(OneVsOneClassifier(list(members), family_weights), classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict `lang_pred`, its confidence `score` (0 to 1) and its `family` for each row of `docs` (`doc_id`, `text`).

    Null texts and texts with no letters return `und` with score 0, as do all texts if the model had no training data.
    Long texts are not truncated. Exact ties are broken alphabetically. Duplicate rows and null ids are preserved, and
    other columns are ignored. Empty input returns an empty DataFrame.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            languages, scores, families = zip(
                *map(broadcast_model.value.predict, batch["text"].to_pylist())
            )
            columns = [
                batch["doc_id"],
                pa.array(languages),
                pa.array(scores),
                pa.array(families, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "family"])

    return in_batches(
        select_id_and_text(docs),
        predict,
        "doc_id bigint, lang_pred string, score double, family string",
    )
