"""SentencePiece encoding and decoding using a tokenizer rebuilt with the `tokenizers` library.

If no piece spans a word boundary, each task tokenizes each distinct word once, using multiple threads, and assembles
each text's token IDs from the cached results. The `sentencepiece` library is used only as a reference for validation.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.batches import (
    BATCH_BYTES,
    select_id_and_text,
    in_batches,
    share,
    slice_text_batches,
)
from roadpulse.llm.piece_models import CONTROL, SPACE_MARKER, PieceModel

_CACHE_BYTES = 16 << 20
_WORD_CHUNK_SIZE = 2048
_ROW_CHUNK_SIZE = 512
_PROBE_TEXTS = [
    "",
    " ",
    "Hello, world!",
    "  two  spaces ",
    " " * 37 + "x",
    "a\tb\r\nc",
    "<s> <0x41> ▁",
    "ﬁ ½ 世界 🦜 é",
]
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _build_list_array(
    lengths: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _build_id_list_array(rows: list[list[int]]) -> pa.ListArray:
    return _build_list_array(
        np.fromiter(map(len, rows), np.int64),
        np.fromiter(chain.from_iterable(rows), np.int32),
    )


class PieceCodec:
    """Batch encoder and decoder between texts and token IDs. Memory use scales with the vocabulary size."""

    def __init__(self, model: PieceModel):
        """Raises ValueError if the rebuilt tokenizer differs from `sentencepiece` on the edge-case probe texts."""
        self.replacer = model.replacer()
        self.trimmer = model.trimmer()
        self.segmenter = model.segmenter()
        self.original = SentencePieceProcessor(model_proto=model.serialized)
        self.prefix = SPACE_MARKER if model.adds_prefix else ""
        self.by_word = not model.pieces_span_words()
        self.trims_spaces = model.trims_spaces
        self.pieces = model.pieces
        self.surfaces = pa.array(model.surfaces(), pa.large_binary())
        ids = self.encode(_PROBE_TEXTS)
        if not all(self.agrees(_PROBE_TEXTS, ids)) or self.decode(ids) != list(
            map(self.original.decode, ids.to_pylist())
        ):
            raise ValueError("the rebuilt tokenizer does not reproduce this model")

    def _marked(self, text: str) -> str:
        """Normalize the text, escape spaces as `SPACE_MARKER`, and insert a literal space at each safe split point."""
        normalized = self.replacer.apply(text) if self.replacer else text
        normalized = (
            self.trimmer.normalize_str(normalized) if self.trimmer else normalized
        )
        # If normalization removes every character, the prefix marker remains unless the model trims whitespace.
        if not (normalized if self.trimmer else text):
            return ""
        escaped = self.prefix + normalized.replace(" ", SPACE_MARKER)
        if not self.by_word:
            return escaped
        return escaped.replace(SPACE_MARKER, " " + SPACE_MARKER).replace(
            SPACE_MARKER + " ", SPACE_MARKER
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        encodings = self.segmenter.encode_batch_fast(
            words.to_numpy(False).tolist(), add_special_tokens=False
        )
        return _build_id_list_array([encoding.ids for encoding in encodings])

    def encoder(self) -> Callable[[list[str]], pa.ListArray]:
        """Return a function that encodes texts to token IDs, reusing a bounded word cache across calls."""
        cached_words, cached_ids = pa.array(
            [], pa.large_string()
        ), _build_id_list_array([])

        def encode(texts: list[str]) -> pa.ListArray:
            nonlocal cached_words, cached_ids
            if cached_words.nbytes > _CACHE_BYTES:
                cached_words, cached_ids = cached_words[:0], cached_ids[:0]
            words = pc.split_pattern(
                pa.array(map(self._marked, texts), pa.large_string()), " "
            )
            dict_encoded = words.flatten().dictionary_encode()
            dict_indices = (
                pc.index_in(cached_words, dict_encoded.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            cache_indices = np.full(len(dict_encoded.dictionary), -1)
            cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
                dict_indices >= 0
            )
            new_words = dict_encoded.dictionary.filter(cache_indices < 0)
            cache_indices[cache_indices < 0] = len(cached_words) + np.arange(
                len(new_words)
            )
            chunks = (
                new_words.slice(start, _WORD_CHUNK_SIZE)
                for start in range(0, len(new_words), _WORD_CHUNK_SIZE)
            )
            cached_words, cached_ids = pa.concat_arrays(
                [cached_words, new_words]
            ), pa.concat_arrays([cached_ids, *map(self._segment, chunks)])
            ids_by_word = cached_ids.take(
                cache_indices[dict_encoded.indices.to_numpy()]
            )
            return pa.ListArray.from_arrays(
                ids_by_word.offsets.take(words.offsets), ids_by_word.values
            )

        return encode

    def encode(self, texts: list[str]) -> pa.ListArray:
        return self.encoder()(texts)

    def _text(self, ids: np.ndarray, raw_bytes: bytes) -> str:
        try:
            text = raw_bytes.decode()
        except UnicodeDecodeError:
            text = _ESCAPED_BYTE_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", raw_bytes.decode(errors="surrogateescape")
            )
        return text[self._added_spaces(ids) :]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip from the decoded text.

        The first piece's space marker is dropped. Models that trim whitespace keep dropping markers up to and
        including the first piece with visible content.
        """
        count = 0
        for piece in (
            self.pieces[token_id]
            for token_id in ids
            if self.pieces[token_id].kind != CONTROL
        ):
            count += piece.text.startswith(SPACE_MARKER) and bool(
                self.prefix or self.trims_spaces
            )
            if not (self.trims_spaces and piece.text == SPACE_MARKER):
                break
        return count

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each ID list to text, or to None if the list is null or has a null or out-of-vocabulary ID."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self.surfaces))
        surfaces = _build_list_array(
            lengths, self.surfaces.take(np.where(in_vocabulary, flat_ids, 0))
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        ends = np.cumsum(lengths)
        return [
            (
                self._text(flat_ids[start:end], raw_bytes)
                if is_valid and in_vocabulary[start:end].all()
                else None
            )
            for is_valid, start, end, raw_bytes in zip(
                ids.is_valid().to_pylist(), ends - lengths, ends, joined
            )
        ]

    def agrees(self, texts: list[str], ids: pa.ListArray) -> list[bool]:
        """Return whether each text's IDs match the `sentencepiece` encoding of the full text."""
        return [
            np.array_equal(self.original.encode_as_numpy(text), row.values)
            for text, row in zip(texts, ids)
        ]


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Encode each row of `docs` (`doc_id`, `text`) to `ids` and `n_tokens`, without BOS or EOS tokens.

    With `verify`, also return `parity` (the IDs match `sentencepiece`) and `round_trip` (they decode back to the input
    text). Null text is treated as empty and produces no IDs. Long texts are not truncated. Score ties are broken as in
    `sentencepiece`. Duplicate rows and null document IDs are preserved, and other columns are ignored. Empty input
    returns no rows.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cap the thread pool, or `tokenizers` starts one thread per machine core in every task.
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        encode_texts = broadcast_codec.value.encoder()
        for batch in slice_text_batches(batches, BATCH_BYTES):
            texts = batch["text"].to_pylist()
            ids = encode_texts(texts)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            }
            if verify:
                columns["parity"] = broadcast_codec.value.agrees(texts, ids)
                columns["round_trip"] = [
                    text == decoded
                    for text, decoded in zip(texts, broadcast_codec.value.decode(ids))
                ]
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>, n_tokens bigint"
        + ", parity boolean, round_trip boolean" * verify
    )
    return in_batches(select_id_and_text(docs), encode_batches, schema)


def decode_pieces(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode each row of `encoded` (`doc_id`, `ids`) to `text`.

    The text is null if `ids` is null or contains a null or out-of-vocabulary ID. Control tokens decode to an empty
    string, and each invalid UTF-8 byte to U+FFFD. Duplicate rows and null document IDs are preserved, and other columns
    are ignored. Empty input returns no rows.
    """
    broadcast_codec = share(encoded.sparkSession, codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, _ROW_CHUNK_SIZE)
                for start in range(0, len(batch), _ROW_CHUNK_SIZE)
            ):
                texts = pa.array(
                    broadcast_codec.value.decode(chunk["ids"]), pa.string()
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    token_ids = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").try_cast("array<int>").alias("ids")
    )
    return in_batches(token_ids, decode_batches, "doc_id bigint, text string")
