"""Document-level quality rules and host-level filtering.

If most of a host's documents fail the rules, all of its documents are rejected, including those that pass. Failure
rates are smoothed with a beta prior fitted across all hosts, so that a small host is not rejected for a few bad pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    Pieces,
    in_batches,
    split_words,
    slice_text_batches,
    sanitize_text,
)
from roadpulse.llm.joins import drop_rejected_rows, join_groups_salted
from roadpulse.llm.urls import extract_host
from roadpulse.scratch import materialize

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Bounds on the prior's effective sample size, in documents. Identical host failure rates would make it infinite.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the smoothed failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.min_words) | too_repetitive

    def any_failed(self) -> Column:
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values, giving each distinct value a unique integer code below `len(values)`."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _in_repeated_window(words: Pieces) -> np.ndarray:
    """Return a mask of the words covered by a `REPEAT_WINDOW`-word n-gram that repeats within the same text.

    N-grams are extended one word at a time, pruning those that are no longer repeated.
    """
    word_ids = _factorize(words.values)
    n_words = len(words.owner)
    starts = np.flatnonzero(
        words.owner[REPEAT_WINDOW - 1 :]
        == words.owner[: max(n_words - REPEAT_WINDOW + 1, 0)]
    )
    ngram_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = _factorize(ngram_ids * n_words + word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(n_words, bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"]
        words = split_words(texts)
        lines = Pieces.of(pc.split_pattern(texts, "\n"))
        lines = lines.where(pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]"))
        is_duplicate = np.ones(len(lines.owner), bool)
        is_duplicate[
            np.unique(
                lines.owner * len(lines.owner) + _factorize(lines.values),
                return_index=True,
            )[1]
        ] = False
        metrics = [
            words.per_text(),
            words.per_text(pc.utf8_length(words.values).to_numpy()),
            [
                len(text) - len(text.translate(None, SYMBOLS))
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            lines.per_text(),
            lines.per_text(is_duplicate),
            words.per_text(_in_repeated_window(words)),
        ]
        columns = [
            batch["key"],
            batch["host"],
            *(np.asarray(metric, np.int64) for metric in metrics),
        ]
        yield pa.record_batch(columns, ["key", "host", *METRIC_COLUMNS])


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to `host_failures` out of `host_docs` using the beta-binomial method of moments."""
    size = F.col("host_docs").cast("double")
    failures = F.col("host_failures").cast("double")
    moments = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures**2 / size),
    )
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = moments.first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failures / n_docs
    weight = _PRIOR_WEIGHTS[0]
    # The expected chi-square is n_hosts - 1 under independence, plus `slope` times the intra-host correlation.
    slope = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    if 0 < mean < 1 and n_hosts > 1 and slope > 0:
        chi_square = (weighted_sum_sq_rates - n_failures * mean) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / slope
        weight = float(
            np.clip(1 / correlation - 1 if correlation > 0 else np.inf, *_PRIOR_WEIGHTS)
        )
    return mean * weight, (1 - mean) * weight


def _row_key(source_col: str) -> Column:
    return F.struct(
        "doc_id", F.xxhash64(F.xxhash64("text"), source_col).alias("content")
    )


def _apply_quality_rules(
    docs: DataFrame, source_col: str, rules: QualityRules
) -> DataFrame:
    texts = docs.select(
        _row_key(source_col).alias("key"),
        extract_host(source_col).alias("host"),
        sanitize_text(),
    )
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics = in_batches(
        texts,
        _compute_metrics,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {metrics_schema}",
    )
    metrics = materialize(metrics).withColumns(
        {
            "base_failed": rules.base_failed(),
            "rules_failed": rules.any_failed(),
            "host_key": F.xxhash64("host"),
        }
    )
    count_exprs = F.count("*").alias("host_docs"), F.count_if("rules_failed").alias(
        "host_failures"
    )
    hosts = materialize(
        metrics.groupBy("host_key").agg(
            *count_exprs, (F.count("host") > 0).alias("named")
        )
    )
    alpha, beta = fit_beta_prior(hosts.where("named"))
    smoothed_rate = F.when(
        F.col("named"),
        (F.col("host_failures") + alpha) / (F.col("host_docs") + alpha + beta),
    )
    is_rejected = F.coalesce(smoothed_rate > rules.max_host_failure_rate, F.lit(False))
    hosts = hosts.select(
        "host_key",
        "host_docs",
        smoothed_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )
    results = join_groups_salted(
        metrics, hosts, "host_key", "host_docs", spread="key"
    ).drop("host_key")
    return results.withColumn("kept", ~F.col("rules_failed") & ~F.col("host_rejected"))


def evaluate_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, host-level results and a `kept` flag for each row of `docs`.

    `docs` must have `doc_id`, `text` and the column named by `source_col`, which holds URLs or bare host names. A row
    is kept if it passes every rule and its host is not rejected. Null and empty texts have no words and fail. Long
    texts are not truncated. Rows without a host are checked against the document rules only. A metric exactly at its
    threshold passes. Duplicate rows are each counted and returned, null document IDs are preserved, and other columns
    are ignored. Empty input returns no rows.
    """
    results = _apply_quality_rules(docs, source_col, rules)
    return results.select(F.col("key.doc_id"), *results.drop("key").columns)


def drop_low_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter `docs` to the rows that `evaluate_quality` flags as `kept`, preserving all columns."""
    return drop_rejected_rows(
        docs,
        _row_key(source_col),
        materialize(
            _apply_quality_rules(docs, source_col, rules)
            .where("NOT kept")
            .select("key")
        ),
    )
