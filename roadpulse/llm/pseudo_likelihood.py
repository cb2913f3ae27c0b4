"""Score documents by masked pseudo-likelihood: the sum of word log-probabilities given left and right context.

The model is trained on the full corpus with parameter averaging. Each task trains a replica on its partition, and
Spark averages the replicas after each of a few steps. Early steps use less data, so that the replicas start the longer
steps from a shared warm start.

Every word is scored using its exact corpus count. Frequent-word counts are broadcast with the network, and the rest
stay in a lookup table that is joined to each document's rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    BATCH_BYTES,
    select_id_and_text,
    in_batches,
    share,
    slice_text_batches,
)
from roadpulse.llm.window_network import (
    UNSEEN_COUNT,
    Trainer,
    Vocabulary,
    WindowNetwork,
    tokenize,
)
from roadpulse.operators.joins import join_lookup
from roadpulse.scratch import materialize

# Longer words stay in the rare-word table, which bounds the broadcast size in bytes as well as in entries.
MAX_WORD_BYTES = 64

_WEIGHTS_PER_BLOCK = 2048
_STEP_GROWTH = 4
_BLOCK_SCHEMA = "block int, n_tokens bigint, weights binary"
_PRELIMINARY_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, log_likelihood double, rare_words array<string>"
)


class CorpusVocabulary(Vocabulary):
    """Full corpus vocabulary. The `rare` DataFrame (`word`, `n`) holds the counts of words not in `words`."""

    def __init__(
        self,
        words: list[str],
        counts: list[int],
        other_count: int,
        other_kinds: int,
        rare: DataFrame,
    ):
        super().__init__(words, counts, other_count, other_kinds)
        self.rare = rare

    def __getstate__(self) -> dict:
        """Exclude the `rare` DataFrame when pickling for the executors."""
        return {name: value for name, value in vars(self).items() if name != "rare"}


@dataclass(frozen=True)
class MaskedModel:
    vocabulary: CorpusVocabulary
    weights: np.ndarray

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.vocabulary, self.weights)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, BATCH_BYTES):
        yield pa.record_batch(
            pc.value_counts(tokenize(batch["text"]).values).flatten(), ["word", "n"]
        )


def _build_vocabulary(texts: DataFrame, vocabulary_size: int) -> CorpusVocabulary:
    counts = in_batches(texts.select("text"), _count_words, "word string, n bigint")
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_distinct_words, n_tokens = counts.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    short_words = counts.where(F.octet_length("word") <= MAX_WORD_BYTES)
    top_words = materialize(
        short_words.orderBy(F.desc("n"), "word").limit(vocabulary_size)
    )
    words, frequencies = (
        top_words.toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
        .to_pydict()
        .values()
    )
    rare_words = counts.join(F.broadcast(top_words), "word", "left_anti")
    return CorpusVocabulary(
        words,
        frequencies,
        n_tokens - sum(frequencies),
        n_distinct_words - len(words),
        rare_words,
    )


def _build_block_batch(block_ids, n_tokens, weights) -> pa.RecordBatch:
    serialized = pa.array(
        (block.astype(np.float32).tobytes() for block in weights), pa.binary()
    )
    columns = [
        pa.array(block_ids, pa.int32()),
        pa.array(n_tokens, pa.int64()),
        serialized,
    ]
    return pa.record_batch(columns, ["block", "n_tokens", "weights"])


def _train_replica(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(model.value.network())
    n_tokens = 0
    for batch in slice_text_batches(batches):
        tokens = tokenize(batch["text"])
        trainer.learn(tokens)
        n_tokens += len(tokens.owner)
    if n_tokens:
        # Weight deltas are zero for words absent from this partition, so they compress well.
        deltas = trainer.network.weights - model.value.weights
        blocks = np.split(
            deltas, range(_WEIGHTS_PER_BLOCK, len(deltas), _WEIGHTS_PER_BLOCK)
        )
        yield _build_block_batch(range(len(blocks)), [n_tokens] * len(blocks), blocks)


def _average_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each block's deltas, weighted by token count. Running sums keep memory independent of replica count."""
    weighted_sums, token_totals = {}, {}
    for batch in batches:
        for block, n_tokens, deltas in zip(*batch.to_pydict().values()):
            weighted_sums[block] = weighted_sums.get(
                block, 0
            ) + n_tokens * np.frombuffer(deltas, np.float32).astype(float)
            token_totals[block] = token_totals.get(block, 0) + n_tokens
    yield _build_block_batch(
        list(token_totals),
        list(token_totals.values()),
        (weighted_sums[block] / token_totals[block] for block in token_totals),
    )


def _train_step(model: MaskedModel, texts: DataFrame) -> MaskedModel:
    replica_deltas = in_batches(
        texts.select("text"),
        partial(_train_replica, share(texts.sparkSession, model)),
        _BLOCK_SCHEMA,
    )
    blocks = sorted(
        in_batches(
            replica_deltas.repartition("block"), _average_replicas, _BLOCK_SCHEMA
        ).collect()
    )
    if not blocks:
        return model
    deltas = np.frombuffer(b"".join(block.weights for block in blocks), np.float32)
    return MaskedModel(model.vocabulary, model.weights + deltas)


def fit_masked_model(
    docs: DataFrame, vocabulary_size: int = 65_536, steps: int = 3, epochs: int = 1
) -> MaskedModel:
    """Train a masked model on `docs` (`doc_id`, `text`). Each epoch is one full pass with `steps` averaging steps.

    Counts are stored for all words. The `vocabulary_size` most frequent words get dedicated embeddings, with ties
    broken by code point order, and the rest use hashed embeddings. The network size depends only on `vocabulary_size`.
    Weights vary slightly with the partitioning of `docs`. The model depends on the word-count scratch table written
    by this function.
    """
    texts = select_id_and_text(docs)
    vocabulary = _build_vocabulary(texts, vocabulary_size)
    model = MaskedModel(vocabulary, WindowNetwork(vocabulary).weights)
    bucket_ends = [_STEP_GROWTH**step for step in range(steps)]
    for epoch in range(epochs):
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(bucket_ends[-1]))
        for start, end in zip([0, *bucket_ends], bucket_ends):
            model = _train_step(model, texts.where((bucket >= start) & (bucket < end)))
    return model


def _adjust_rare_word_scores(
    scores: DataFrame, vocabulary: CorpusVocabulary
) -> DataFrame:
    """Correct preliminary scores to use each rare word's exact count instead of the mean count the network used."""
    # `doc_id` may be duplicated or null, so add a surrogate key. Materialize it to keep the values stable.
    scores = materialize(scores.withColumn("row", F.monotonically_increasing_id()))
    occurrences = join_lookup(
        scores.select("row", F.explode("rare_words").alias("word")),
        vocabulary.rare,
        ["word"],
        "left",
    )
    log_ratio = F.log(F.coalesce("n", F.lit(UNSEEN_COUNT)) / vocabulary.mean_rare_count)
    adjustments = occurrences.groupBy("row").agg(F.sum(log_ratio).alias("gain"))
    adjusted_score = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return scores.join(adjustments, "row", "left").select(
        "doc_id", "n_tokens", adjusted_score.alias("log_likelihood")
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute `n_tokens`, total `log_likelihood` and `pseudo_perplexity` for each row of `docs` (`doc_id`, `text`).

    Null and empty texts have no tokens, a log-likelihood of 0 and a null perplexity. Long texts are not truncated, and
    identical texts get identical scores. Duplicate rows and null document IDs are preserved, and other columns are
    ignored. Empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = broadcast_model.value.network()
        for batch in slice_text_batches(batches):
            tokens = tokenize(batch["text"])
            ids, positions = network.vocabulary.stream(tokens)
            log_likelihoods = tokens.per_text(
                network.log_probabilities_at(ids, positions)
            ).astype(float)
            rare_tokens = tokens.where(
                pa.array(ids[positions] >= len(network.vocabulary.words))
            )
            rare_words = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(rare_tokens.per_text())), rare_tokens.values
            )
            columns = [batch["doc_id"], tokens.per_text(), log_likelihoods, rare_words]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "log_likelihood", "rare_words"]
            )

    scored = _adjust_rare_word_scores(
        in_batches(select_id_and_text(docs), score_batches, _PRELIMINARY_SCORE_SCHEMA),
        model.vocabulary,
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )
