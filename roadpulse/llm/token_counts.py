"""Compute exact BPE token counts while skipping the merge step for most of the text.

Before the job starts, every vocabulary entry is tokenized once to find those that encode to a single token. A
pre-token that matches one of them counts as 1 without running the merges. Vocabulary membership alone is not enough,
because higher-priority merges may produce different tokens.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from roadpulse.llm.batches import (
    BoundedCache,
    select_id_and_text,
    in_batches,
    share,
    slice_text_batches,
)

# Matches a word and its leading whitespace. Text is split only where a space or newline follows non-whitespace.
_WORD_PATTERN = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_PROBE_TEXTS = [
    "It's one of the  two,\tor 3 ...",
    " a\n\nb \r\n c  d  ",
    "x ;\n)\n\n- e ́ in the 世界 12 345",
]


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer and the pre-tokens verified to encode to one token. Memory use scales with the vocabulary size."""

    tokenizer: Tokenizer
    whole_tokens: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a `tokenizers` JSON file. Raises ValueError unless it is deterministic BPE within word boundaries."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        if (
            not isinstance(model, models.BPE)
            or model.dropout
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(
                f"{path} is not a deterministic byte-pair tokenizer with a pre-tokenizer"
            )
        candidates = {
            token.removesuffix(model.end_of_word_suffix or "")
            for token in tokenizer.get_vocab(False)
        }
        counter = cls(
            tokenizer,
            frozenset(token for token in candidates if len(model.tokenize(token)) == 1),
        )
        count_fn = counter.counting_function()
        if any(
            count_fn(probe) != counter.count_by_encoding(probe)
            for probe in _PROBE_TEXTS
        ):
            raise ValueError(f"the tokens of {path} reach across words")
        return counter

    def count_by_encoding(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def counting_function(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, using a bounded cache of per-word counts."""
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self.tokenizer.model.tokenize
        whole_tokens = self.whole_tokens
        added_patterns = (
            re.escape(token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        find_added_token = re.compile("|".join(added_patterns) or "(?!)").search
        pre_token_cache = BoundedCache(lambda pre_token: len(tokenize(pre_token)))

        def count_word_tokens(word: str) -> int:
            normalized = normalizer.normalize_str(word) if normalizer else word
            if find_added_token(word) or find_added_token(normalized):
                return self.count_by_encoding(word)
            return sum(
                [
                    1 if pre_token in whole_tokens else pre_token_cache[pre_token]
                    for pre_token, _ in pre_tokenize(normalized)
                ]
            )

        word_cache = BoundedCache(count_word_tokens)
        return lambda text: sum(
            map(word_cache.__getitem__, _WORD_PATTERN.findall(text))
        )


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Compute `n_bytes` (UTF-8) and `n_tokens` for each row of `docs` (`doc_id`, `text`).

    No special tokens are added, but one that appears literally in a text counts as that token. Null and empty texts
    have a count of 0, and long texts are not truncated. Duplicate rows and null document IDs are preserved, and other
    columns are ignored. Merge ties are broken by the `tokenizers` library. Empty input returns no rows.
    """
    broadcast_counter = share(docs.sparkSession, counter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_fn = broadcast_counter.value.counting_function()
        for batch in slice_text_batches(batches):
            counts = pa.array(map(count_fn, batch["text"].to_pylist()), pa.int64())
            yield batch.select(["doc_id", "n_bytes"]).append_column("n_tokens", counts)

    texts = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    return in_batches(
        texts, count_batches, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
