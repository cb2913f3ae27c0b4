"""Shingling, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search" (2012).
Signatures store one byte per MinHash value, following Li and König, "b-bit minwise hashing" (2010).
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.llm.batches import mix_bits, split_words

_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_CHUNK_SIZE = 512
_POSTERIOR_STEPS = 10_000


@dataclass
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least `percent` / 100. A shingle
    is `shingle_words` consecutive words with ASCII letters lowercased; a shorter text forms a single shingle.
    Signatures have `bands` bands of `band_rows` hashes and are compared `batch_hashes` hashes at a time. A pair is
    pruned once its posterior probability of meeting the threshold falls below `miss_probability`. With the defaults,
    5 in a million pairs exactly at the threshold share no band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    batch_hashes: int = 40
    miss_probability: float = 1e-6
    factors: np.ndarray = field(init=False, repr=False, compare=False)
    least_matches: dict[int, int] = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be from 1 to 100 percent"
            )
        if not (0 < self.band_rows < 8 and 0 < self.bands < 128):
            raise ValueError("a bucket's number holds up to 7 rows of up to 127 bands")
        n_hashes = self.bands * self.band_rows
        self.factors = np.random.default_rng(0).integers(
            2**32, size=n_hashes, dtype=np.uint32
        ) | np.uint32(1)
        batch_ends = [*range(self.batch_hashes, n_hashes, self.batch_hashes), n_hashes]
        self.least_matches = {
            n_compared: self._least_plausible(n_compared) for n_compared in batch_ends
        }

    def _least_plausible(self, n_compared: int) -> int:
        """Return the minimum matches in `n_compared` hashes to avoid pruning, given a uniform prior on similarity."""
        similarity = (np.arange(_POSTERIOR_STEPS) + 0.5) / _POSTERIOR_STEPS
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            n_compared - matches
        ) * np.log1p(-match_prob)
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        duplicate_prob = density[:, similarity >= self.percent / 100].sum(
            axis=1
        ) / density.sum(axis=1)
        return min(int(np.sum(duplicate_prob < self.miss_probability)), n_compared)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints."""
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.cast(pa.large_binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        hashes = vocab_hashes[encoded.indices.to_numpy()]
        # Start a shingle at every word and extend it without crossing a text boundary.
        shingles = hashes.copy()
        for offset in range(1, self.shingle_words):
            same_text = words.owner[offset:] == words.owner[:-offset]
            np.copyto(
                shingles[:-offset],
                mix_bits(shingles[:-offset]) + hashes[offset:],
                where=same_text,
            )
        sets = []
        for text_shingles in np.split(shingles, np.cumsum(words.per_text())[:-1]):
            ordered = np.sort(
                text_shingles[: max(len(text_shingles) - self.shingle_words + 1, 1)]
            )
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        return sets

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature. Fingerprints are already random, so odd multipliers suffice to permute them."""
        min_hashes = np.full_like(self.factors, 2**32 - 1)
        shingles = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(shingles), _SHINGLE_CHUNK_SIZE):
            np.minimum(
                min_hashes,
                (shingles[start : start + _SHINGLE_CHUNK_SIZE] * self.factors).min(
                    axis=0
                ),
                out=min_hashes,
            )
        return mix_bits(min_hashes).astype(np.uint8).tobytes()

    def bucket_column(self) -> Column:
        """Build an array of LSH bucket ids from the `signature` column. Each id is a band index followed by its bytes."""
        band_exprs = (
            f"{band << 8 * self.band_rows}L"
            f" + bigint(conv(hex(substr(signature, {band * self.band_rows + 1}, {self.band_rows})), 16, 10))"
            for band in range(self.bands)
        )
        return F.expr(f"array({', '.join(band_exprs)})")

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the same bucket ids as `bucket_column` for each row of a signature matrix."""
        place_values = 256 ** np.arange(self.band_rows - 1, -1, -1)
        bands = signatures.reshape(-1, self.bands, self.band_rows)
        return bands @ place_values + (np.arange(self.bands) << 8 * self.band_rows)

    def sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass the Bayesian test after every batch of hashes."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.least_matches.items():
            if not len(left):
                break
            matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            start = end
        return left, right

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
