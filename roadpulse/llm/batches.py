"""Arrow batch utilities that keep a task's memory usage independent of its input size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_SLICE_BYTES = 1 << 20
_CACHE_ENTRY_BYTES = 100
# The standard 64-bit Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """Return `column` as `text` that Python can decode: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text())


def in_batches(rows: DataFrame, work: Callable, schema: StructType | str) -> DataFrame:
    """Apply `work` with `mapInArrow` in small batches, releasing unused worker memory after each task.

    Each text batch is copied several times in off-heap memory during transfer to Python. Unless a batch size is
    already configured, this lowers Spark's default of 64 MiB for the rest of the session.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _DEFAULT_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes` of `text`. An oversized text stays intact and ends its slice."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, length in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the numeric column `key`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_key_start)])
            buffered = []
        buffered.append(batch.slice(last_key_start))
    if buffered:
        yield pa.concat_batches(buffered)


class Pieces(NamedTuple):
    """A flattened array of words or lines from several texts, with each one's source text index in `owner`."""

    values: pa.Array
    owner: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, lists: pa.Array) -> "Pieces":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten(), np.repeat(np.arange(len(lists)), lengths), len(lists)
        )

    def where(self, mask: pa.Array) -> "Pieces":
        return Pieces(
            self.values.filter(mask),
            self.owner[mask.to_numpy(zero_copy_only=False)],
            self.n_texts,
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the pieces in each text, or sum their `weights` if given."""
        return np.bincount(self.owner, weights, self.n_texts)


def split_words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). Null texts produce no words."""
    pieces = Pieces.of(pc.ascii_split_whitespace(texts))
    return pieces.where(pc.not_equal(pc.binary_length(pieces.values), 0))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects the low 32 bits of the output."""
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


class BoundedCache(dict):
    """A cache of `compute` results by string key, cleared when its estimated size exceeds `max_bytes`."""

    def __init__(self, compute: Callable[[str], object], max_bytes: int = 64 << 20):
        super().__init__()
        self.compute = compute
        self.max_bytes = max_bytes
        self.n_bytes = 0

    def __missing__(self, key: str):
        if self.n_bytes > self.max_bytes:
            self.clear()
            self.n_bytes = 0
        self.n_bytes += len(key) + _CACHE_ENTRY_BYTES
        self[key] = result = self.compute(key)
        return result


class _PickleByValue:
    """A wrapper that unpickles as `value` and embeds its classes, which a plain broadcast would need installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Each worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
