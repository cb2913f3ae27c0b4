"""Jobs that run each corpus operator with production settings on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.exact_dedup import DigestIndex, flag_exact_duplicates
from roadpulse.llm.extraction import extract_main_text
from roadpulse.llm.language import fit_languages, identify_languages
from roadpulse.llm.minhash import SimilarityConfig
from roadpulse.llm.mixing import MixtureConfig, mix_sources
from roadpulse.llm.near_dedup import flag_near_duplicates
from roadpulse.llm.piece_models import PieceModel
from roadpulse.llm.pieces import PieceCodec, encode_pieces
from roadpulse.llm.pseudo_likelihood import fit_masked_model, score_documents
from roadpulse.llm.quality import evaluate_quality
from roadpulse.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    is_held_out,
    load,
    tokenizer_file,
)
from roadpulse.llm.token_counts import TokenCounter, count_tokens
from roadpulse.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity
from roadpulse.sources.datasets import ensure_parallelism


def _load_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents, repartitioning if there are too few input files to use the whole cluster."""
    return ensure_parallelism(load(spark, data_dir, "documents"), "doc_id")


def language_id(
    spark: SparkSession, data_dir: str, examples_per_language: int = 1000
) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    model = fit_languages(
        load(spark, data_dir, "documents").where(~is_held_out()), examples_per_language
    )
    predictions = identify_languages(
        _load_partitioned_documents(spark, data_dir), model
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of `limit` tokens."""
    counter = TokenCounter.from_file(tokenizer or tokenizer_file(WORD_TOKENIZER))
    return count_tokens(
        _load_partitioned_documents(spark, data_dir), counter
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def piece_encoding(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece IDs, with round-trip and `sentencepiece` parity checks."""
    codec = PieceCodec(PieceModel.from_file(model or tokenizer_file(PIECE_MODEL)))
    return encode_pieces(_load_partitioned_documents(spark, data_dir), codec)


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Map each document to the lowest document ID in its connected component of near-duplicates."""
    return flag_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(shingle_words, percent)
    )


def masked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by masked pseudo-likelihood with a model trained on the full corpus."""
    return score_documents(
        _load_partitioned_documents(spark, data_dir),
        fit_masked_model(load(spark, data_dir, "documents")),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labelled: int = 250_000
) -> DataFrame:
    """Score each document's toxicity, training on at most `max_labelled` documents outside the holdout set."""
    docs = _load_partitioned_documents(spark, data_dir)
    labels = load(spark, data_dir, "labels").where(~is_held_out())
    scores = score_toxicity(
        docs, fit_toxicity(sample_labelled_texts(docs, labels, max_labelled))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "matched"
    )


def source_mix(spark: SparkSession, data_dir: str, **mixture: float) -> DataFrame:
    """Sample a training mix in which no source dominates. Keyword arguments are passed to `MixtureConfig`."""
    return mix_sources(load(spark, data_dir, "documents"), MixtureConfig(**mixture))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as a single line of plain text."""
    texts = extract_main_text(load(spark, data_dir, "pages"), separator=" ")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared_lines")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, host-level results and a `kept` flag for each document."""
    results = evaluate_quality(load(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def exact_duplicates(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates.

    If an `index` directory is given, also deduplicate against texts from previous runs.
    """
    with DigestIndex(spark, index) as digest_index:
        return flag_exact_duplicates(load(spark, data_dir, "documents"), digest_index)
