"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet in the shared
scratch directory, so losing an executor recomputes at most part of one stage. All stages except the last preserve
their input columns. See each stage's operator for how it handles nulls, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from roadpulse.llm.mixing import select_mixed_rows
from roadpulse.llm.near_dedup import drop_near_duplicates
from roadpulse.llm.piece_models import PieceModel
from roadpulse.llm.pieces import PieceCodec, encode_pieces
from roadpulse.llm.quality import drop_low_quality
from roadpulse.llm.tables import PIECE_MODEL, load, tokenizer_file
from roadpulse.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and symbol-heavy documents, and entire sources dominated by them."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep one row with the highest id per group."""
    with DigestIndex(spark) as index:
        return drop_exact_duplicates(docs, index)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by 80% five-word shingle overlap and keep one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to match their target weights."""
    return select_mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as verified SentencePiece token ids."""
    return encode_pieces(
        docs, PieceCodec(PieceModel.from_file(tokenizer_file(PIECE_MODEL)))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
