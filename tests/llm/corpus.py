"""Helpers for building small synthetic test corpora."""

import random

import duckdb

from roadpulse.llm.tables import TABLES
from tests.support import write_rows

DOCUMENT_SCHEMA = TABLES["documents"]

# Column names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = "key row kept score block epoch digest n_tokens component_id host lines draw _salt a.b".split()


def prose(
    seed: int, n_words: int = 60, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_document(doc_id, text, source="web", lang="en") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Two words",
    "É é İ ß ΟΔΟΣ é ǅ",
    "no break　here\x1cor\x85there\x00",
    "it's 12,345 <|endoftext|> and x<|startoftext|>y <s> <0x41> <|ENDOFTEXT|>",
    "世界 🦜🦜 \U0010ffff",
    "a b c d e a b c d e a b c d\nsame\n \n \nsame\nsame \r\n#*$%&|<>",
    "x" * 5000,
    prose(1, 200_000),
]


def write_corpus(data_dir, **tables) -> str:
    for name, schema in TABLES.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
