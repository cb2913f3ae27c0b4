"""Table schemas, loading helpers and tokenizer file paths for a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.datasets import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}
FOLDS = 5

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)
