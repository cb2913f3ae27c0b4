"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

Labelled documents are used to learn the terms, an allowlist of benign words within a small edit distance of a term,
the rate of chance matches for a given text length, and how much to discount matches in quotations or reported speech.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import compress, count, starmap
from math import log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    BATCH_BYTES,
    BoundedCache,
    select_id_and_text,
    in_batches,
    share,
    slice_text_batches,
    sanitize_text,
)
from roadpulse.llm.fuzzy import FuzzyLexicon, Match
from roadpulse.scratch import materialize

# Context words that signal direct address or reported speech, in English, French, German and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself tu toi vous du dich dir dein deine tú usted eres".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says called calls wrote quote quoted word term insult slur dit traité mot terme insulte "
    "sagte nannte schrieb wort begriff dijo llamó escribió palabra término insulto".split()
)
CONTEXT_WORDS = 4

# Prior probabilities that a term is abusive in each context, and that an unseen word at a given edit distance is a
# variant of the term. Labels update both priors, which are weighted by the document pseudo-counts below.
ABUSE_PROBABILITY_BY_CONTEXT = {
    "addressed": 0.99,
    "plain": 0.95,
    "reported": 0.4,
    "quoted": 0.3,
    "quoted and reported": 0.1,
}
MATCH_PROBABILITY_BY_EDITS = {0: 1.0, 1: 0.8, 2: 0.6}
_CONTEXT_PRIOR_DOCS, _SPELLING_PRIOR_DOCS = 20, 1
# Intercept, log-evidence and log-length weights. With these, a single match scores roughly its term's confidence.
_PRIOR_WEIGHTS = (0.7, 1.9, 0.0)
_TYPICAL_WORDS = 200
_NEWTON_STEPS = 200

_SEED_CONFIDENCE = 0.95
_SAMPLE_MARGIN = 100
_LETTERS_PER_EDIT, _MAX_EDITS = 4, 2
# Symbols commonly used to obfuscate letters are treated as part of the word.
_WORD_PATTERN = re.compile(r"[@$]?\w+(?:[*@$!#]+\w+)*")
# Matches text in paired quotation marks on a single line, or a reply-style quoted line starting with ">".
_QUOTATION_PATTERN = re.compile(
    r"""( "(?<!\w") [^"\n]* " | '(?<!\w') \w [^'\n]* '(?!\w) | “ [^“”\n]* ” | „ [^„“”\n]* [“”] | ‘ [^‘’\n]* ’
        | « [^«»\n]* » | >(?<![^\n]>) .* )""",
    re.VERBOSE,
)


class Hit(NamedTuple):
    word: str
    match: Match
    context: str


def _tokenize_with_quote_flags(text: str) -> tuple[list[str], list[bool]]:
    """Return the lowercased words and a parallel list of flags marking those inside quotations."""
    words, quoted = [], []
    for index, segment in enumerate(_QUOTATION_PATTERN.split(text.lower())):
        words += _WORD_PATTERN.findall(segment)
        quoted += [index % 2 == 1] * (len(words) - len(quoted))
    return words, quoted


def _classify_context(words: list[str], index: int, quoted: bool) -> str:
    window = words[max(index - CONTEXT_WORDS, 0) : index + CONTEXT_WORDS + 1]
    reported = not REPORTED_SPEECH_WORDS.isdisjoint(window)
    if quoted:
        return "quoted and reported" if reported else "quoted"
    if not SECOND_PERSON_WORDS.isdisjoint(window):
        return "addressed"
    return "reported" if reported else "plain"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    `terms` maps each term to its confidence, and `meant` holds learned overrides of `MATCH_PROBABILITY_BY_EDITS`.
    """

    terms: dict[str, float]
    harmless: frozenset[str] = frozenset()
    meant: dict[Match, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = _PRIOR_WEIGHTS
    abuse: dict[str, float] = field(default_factory=ABUSE_PROBABILITY_BY_CONTEXT.copy)

    def hit_finder(self) -> Callable[[str], tuple[list[Hit], int]]:
        """Build a function that returns a text's lexicon hits and word count."""
        lexicon = FuzzyLexicon(
            {
                term: min(len(term) // _LETTERS_PER_EDIT, _MAX_EDITS)
                for term in self.terms
            }
        )
        match_cache = BoundedCache(
            lambda word: None if word in self.harmless else lexicon.nearest(word)
        )

        def find_hits(text: str) -> tuple[list[Hit], int]:
            words, quoted = _tokenize_with_quote_flags(text)
            hits = [
                Hit(
                    words[index],
                    match_cache[words[index]],
                    _classify_context(words, index, quoted[index]),
                )
                for index in compress(count(), map(match_cache.__getitem__, words))
            ]
            return hits, len(words)

        return find_hits

    def features(self, hits: list[Hit], n_words: int) -> tuple[float, float, float]:
        """Return the intercept, log-evidence and log-length features.

        The evidence is the negative log probability that every hit is a false positive.
        """
        hit_probs = (
            self.terms[match.term]
            * self.meant.get(match, MATCH_PROBABILITY_BY_EDITS[match.edits])
            for _, match, _ in hits
        )
        return (
            1.0,
            log(-sum(log1p(-prob) for prob in hit_probs)),
            log(n_words / _TYPICAL_WORDS),
        )

    def score(self, hits: list[Hit], n_words: int) -> float:
        """Return the maximum abuse probability over contexts, scoring each on hits in contexts at least as abusive."""
        scores = [0.0]
        for abuse_prob in {self.abuse[hit.context] for hit in hits}:
            features = self.features(
                [hit for hit in hits if self.abuse[hit.context] >= abuse_prob], n_words
            )
            scores.append(abuse_prob * _sigmoid(np.dot(features, self.calibration)))
        return float(max(scores))


def _collect_word_evidence(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each unquoted word's clean document count and a hash of its neighbours (`setting`) in toxic documents."""
    for batch in slice_text_batches(batches, BATCH_BYTES):
        clean_counts, toxic_contexts = Counter(), set()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = _WORD_PATTERN.findall(
                " ".join(_QUOTATION_PATTERN.split(text.lower())[::2])
            )
            if toxic:
                toxic_contexts.update(
                    dict(zip(words, zip(["", *words], [*words[1:], ""]))).items()
                )
            else:
                clean_counts.update(set(words))
        hashes = [
            xxhash.xxh32_intdigest(" ".join(neighbours).encode())
            for _, neighbours in toxic_contexts
        ]
        columns = {
            "word": pa.array(
                [*clean_counts, *(word for word, _ in toxic_contexts)], pa.string()
            ),
            "setting": pa.array([None] * len(clean_counts) + hashes, pa.int64()),
            "n_clean": pa.array(
                [*clean_counts.values()] + [0] * len(toxic_contexts), pa.int64()
            ),
        }
        yield pa.record_batch(columns)


def _learn_terms(
    examples: DataFrame, base_rate: float, min_precision: float, min_evidence: float
) -> dict:
    """Return the words that indicate toxicity, mapped to their confidence.

    Toxic uses count once per distinct pair of neighbours, so duplicates of a toxic text do not flag all of its words.
    """
    evidence = in_batches(
        examples, _collect_word_evidence, "word string, setting bigint, n_clean bigint"
    )
    word_counts = evidence.groupBy("word").agg(
        F.count_distinct("setting").alias("toxic"), F.sum("n_clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    clean_log_ratio = F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + clean_log_ratio
    is_predictive = (precision >= max(min_precision, base_rate)) & (
        log_likelihood_ratio >= min_evidence
    )
    return dict(
        word_counts.where(is_predictive)
        .select("word", (toxic + base_rate) / (toxic + clean + 1))
        .collect()
    )


def _find_misspellings(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    find_hits = model.value.hit_finder()
    row_type = pa.struct(
        {
            "toxic": pa.bool_(),
            "word": pa.string(),
            "edits": pa.int32(),
            "term": pa.string(),
        }
    )
    for batch in slice_text_batches(batches):
        rows = []
        for (hits, _), toxic in zip(
            map(find_hits, batch["text"].to_pylist()), batch["toxic"].to_pylist()
        ):
            rows += {(toxic, hit.word, *hit.match) for hit in hits if hit.match.edits}
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _learn_spellings(
    model: ToxicityModel, examples: DataFrame, base_rate: float
) -> ToxicityModel:
    """Allowlist fuzzy matches found mostly in clean documents, and estimate match probabilities for new variants.

    Words seen exactly once are used as a proxy for unseen words.
    """
    find_misspellings = partial(_find_misspellings, share(examples.sparkSession, model))
    misspellings = in_batches(
        examples,
        find_misspellings,
        "toxic boolean, word string, edits int, term string",
    )
    count_aggs = F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n")
    word_counts = materialize(
        misspellings.groupBy("word", "edits", "term").agg(*count_aggs)
    )
    allowlist = word_counts.where("2 * n_toxic <= n")
    match_probs = {}
    for edits, term, n_toxic, n in (
        word_counts.where("n = 1")
        .groupBy("edits", "term")
        .sum("n_toxic", "n")
        .collect()
    ):
        excess_toxic = max(n_toxic - base_rate * n, 0) / (1 - base_rate)
        prior = MATCH_PROBABILITY_BY_EDITS[edits] * _SPELLING_PRIOR_DOCS
        match_probs[Match(edits, term)] = (excess_toxic + prior) / (
            n + _SPELLING_PRIOR_DOCS
        )
    return replace(
        model,
        harmless=frozenset(allowlist.select("word").toArrow()["word"].to_pylist()),
        meant=match_probs,
    )


def _extract_calibration_features(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the label, most abusive context and features of each document with at least one hit."""
    find_hits = model.value.hit_finder()
    row_type = pa.struct(
        {
            "toxic": pa.bool_(),
            "context": pa.string(),
            "features": pa.list_(pa.float64()),
        }
    )
    for batch in slice_text_batches(batches):
        rows = [
            (
                toxic,
                max(
                    (hit.context for hit in hits), key=ABUSE_PROBABILITY_BY_CONTEXT.get
                ),
                model.value.features(hits, n_words),
            )
            for (hits, n_words), toxic in zip(
                map(find_hits, batch["text"].to_pylist()), batch["toxic"].to_pylist()
            )
            if hits
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _fit_logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with a unit-variance Gaussian prior centred on `_PRIOR_WEIGHTS`.

    The Newton steps use an upper bound on the Hessian, so they never overshoot.
    """
    weights = np.array(_PRIOR_WEIGHTS)
    inv_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(len(weights)))
    for _ in range(_NEWTON_STEPS):
        weights += inv_hessian @ (
            features.T @ (labels - _sigmoid(features @ weights))
            - (weights - _PRIOR_WEIGHTS)
        )
    return weights


def _calibrate(
    model: ToxicityModel, examples: DataFrame, max_docs: int
) -> ToxicityModel:
    extract_features = partial(
        _extract_calibration_features, share(examples.sparkSession, model)
    )
    matched_docs = in_batches(
        examples,
        extract_features,
        "toxic boolean, context string, features array<double>",
    )
    sample = (
        matched_docs.orderBy(F.xxhash64(*matched_docs.columns))
        .limit(max_docs)
        .toArrow()
    )
    toxic = sample["toxic"].to_numpy()
    contexts = sample["context"].to_numpy()
    features = np.array(sample["features"].to_pylist()).reshape(-1, len(_PRIOR_WEIGHTS))
    in_abusive_context = np.array(
        [ABUSE_PROBABILITY_BY_CONTEXT[context] > 0.5 for context in contexts], bool
    )
    weights = _fit_logistic_weights(
        features[in_abusive_context], toxic[in_abusive_context]
    )
    abuse_probs = {}
    for context, prior in ABUSE_PROBABILITY_BY_CONTEXT.items():
        observed = toxic[contexts == context].sum()
        expected = _sigmoid(features[contexts == context] @ weights).sum()
        abuse_probs[context] = min(
            float(
                (observed + prior * _CONTEXT_PRIOR_DOCS)
                / (expected + _CONTEXT_PRIOR_DOCS)
            ),
            1.0,
        )
    return replace(model, calibration=tuple(weights.tolist()), abuse=abuse_probs)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Join `docs` to `labels` (`doc_id`, `toxic`) and return the `text` and `toxic` columns for `fit_toxicity`.

    At most `max_ids` labelled ids are sampled by hash. They are broadcast to avoid shuffling the text. Label rows
    containing a null are ignored, and an id with multiple labels is toxic if any of them is.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that only plausible candidates for the smallest keys reach the final top-k task.
    candidates = doc_labels.where(
        sample_key * doc_labels.count() <= 2 * max_ids + _SAMPLE_MARGIN
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_ids)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity(
    labelled_docs: DataFrame,
    seed_terms: Sequence[str] = (),
    min_precision: float = 0.7,
    min_evidence: float = 7.5,
    calibration_docs: int = 100_000,
) -> ToxicityModel:
    """Fit a model on `labelled_docs` (`text`, `toxic` 0 or 1), ignoring rows with a null in either column.

    The lexicon contains the `seed_terms` plus words with at least `min_precision` of their uses in toxic documents and
    a log-likelihood ratio of at least `min_evidence` against the base rate. Without labels, it contains only the seeds.
    Word counts use all rows, while the calibration weights are fitted on at most `calibration_docs` rows.
    All terms and allowlisted words are kept, so model size grows with the vocabulary of `labelled_docs`.
    """
    non_null_docs = labelled_docs.select("text", "toxic").dropna()
    examples = materialize(
        non_null_docs.select(sanitize_text(), F.col("toxic").cast("boolean"))
    )
    n_toxic, n_examples = examples.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    seeds = dict.fromkeys(map(str.lower, seed_terms), _SEED_CONFIDENCE)
    model = ToxicityModel(
        seeds | _learn_terms(examples, base_rate, min_precision, min_evidence)
    )
    return _calibrate(
        _learn_spellings(model, examples, base_rate), examples, calibration_docs
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a `score` (0 to 1), `predicted` label and `matched` words for each row of `docs` (`doc_id`, `text`).

    Scores of 0.5 or more predict 1. Texts without a match, including null and empty ones, score 0. Long texts are not
    truncated. Duplicate rows and null ids are preserved, and other columns are ignored. Empty input produces empty
    output.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_hits = broadcast_model.value.hit_finder()
        for batch in slice_text_batches(batches):
            doc_hits = list(map(find_hits, batch["text"].to_pylist()))
            matched = pa.array(
                [sorted({hit.word for hit in hits}) for hits, _ in doc_hits],
                pa.list_(pa.string()),
            )
            scores = pa.array(
                starmap(broadcast_model.value.score, doc_hits), pa.float64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "matched": matched}
            )

    scored = in_batches(
        select_id_and_text(docs),
        score_batches,
        "doc_id bigint, score double, matched array<string>",
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "matched",
    )
