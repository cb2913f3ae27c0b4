"""A small neural network that predicts a masked word from the context window around it.

The context embeddings feed a single hidden layer. The output is a two-level hierarchical softmax, so each word needs
two small softmaxes instead of one over the vocabulary: the network predicts a row of a table, then a cell in that row.
Frequent words have a dedicated cell, and the others share a cell's probability in proportion to their counts. On the
input side, in-vocabulary words have dedicated embeddings, and out-of-vocabulary (OOV) words use hash buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadpulse.llm.batches import Pieces, split_words

WINDOW_RADIUS = 2
# Pseudo-count for words absent from the corpus, lower than any observed count.
UNSEEN_COUNT = 0.5
_HASHED_IDS = 1 << 16
_NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in range(-WINDOW_RADIUS, WINDOW_RADIUS + 1) if offset]
)
_EMBEDDING = 8
_HIDDEN = 32
_ROWS = 32
_COLUMNS = 32
_NUM_CELLS = _ROWS * _COLUMNS
_BATCH_SIZE = 2048
_EMBEDDING_RATE = 0.2
_ADAM_RATE = 0.004
_ADAM_DECAYS = (0.9, 0.99)
_LOGIT_RANGE = 40.0
_PUNCTUATION = ".,;:!?\"'()"


def tokenize(texts: pa.Array) -> Pieces:
    """Split texts into lowercased words and strip the surrounding punctuation."""
    words = split_words(pc.utf8_lower(texts))
    return words._replace(values=pc.ascii_trim(words.values, _PUNCTUATION))


class Vocabulary:
    """Token id mapping: vocabulary words by descending frequency, then OOV hash buckets, then padding (`edge`)."""

    def __init__(
        self, words: list[str], counts: list[int], other_count: int, other_kinds: int
    ):
        self.words = pa.array(words, pa.string())
        self.edge = len(words) + _HASHED_IDS
        counts = np.array([*counts, other_count + UNSEEN_COUNT], float)
        n_head = _NUM_CELLS // 2
        tail_counts = counts[n_head:-1]
        tail_cells = n_head + (np.cumsum(tail_counts) - tail_counts) * (
            _NUM_CELLS - n_head - 1
        ) // max(tail_counts.sum(), 1)
        cell = np.concatenate(
            [np.arange(min(n_head, len(words))), tail_cells, [_NUM_CELLS - 1]]
        ).astype(np.int16)
        self.cell_counts = np.bincount(cell, counts, _NUM_CELLS)
        # The last cell holds all OOV words, plus one placeholder for unseen words.
        self.mean_rare_count = counts[-1] = float(counts[-1] / (other_kinds + 1))
        self.cell = np.pad(cell, (0, _HASHED_IDS - 1), "edge")
        self.log_within_cell = np.pad(
            np.log(counts / self.cell_counts[cell]), (0, _HASHED_IDS - 1), "edge"
        )

    def _ids(self, words: pa.Array) -> np.ndarray:
        ids = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        oov_words = (
            words.filter(ids < 0).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        ids[ids < 0] = (
            len(self.words)
            + np.fromiter(map(xxhash.xxh32_intdigest, oov_words), np.int64)
            % _HASHED_IDS
        )
        return ids

    def stream(self, tokens: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with padding around each text, and each token's position in it."""
        positions = np.arange(len(tokens.owner)) + WINDOW_RADIUS * (tokens.owner + 1)
        ids = np.full(len(positions) + WINDOW_RADIUS * (tokens.n_texts + 1), self.edge)
        ids[positions] = self._ids(tokens.values)
        return ids, positions


def _softmax(logits: np.ndarray) -> np.ndarray:
    probs = np.exp(logits.clip(-_LOGIT_RANGE, _LOGIT_RANGE, out=logits), out=logits)
    probs *= (1 / (probs @ np.ones(probs.shape[1], probs.dtype)))[:, None]
    return probs


@dataclass
class _Activations:
    """Activations from one forward pass. Examples are sorted by target row, and `spans` holds each row's slice."""

    order: np.ndarray
    spans: list[tuple[int, slice]]
    context: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    row_chances: np.ndarray
    column_chances: np.ndarray
    true_row: tuple[np.ndarray, np.ndarray]
    true_column: tuple[np.ndarray, np.ndarray]


class WindowNetwork:
    """Masked word model whose layers are views of the flat `weights` vector.

    If `weights` is omitted, the network is initialized to the unigram model. The last hidden unit is fixed at 1, so
    the last row of each output weight matrix is its bias.
    """

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        shapes = [
            (vocabulary.edge + 1, _EMBEDDING),
            (len(_NEIGHBOUR_OFFSETS) * _EMBEDDING, _HIDDEN),
            (_HIDDEN, _ROWS),
            (_ROWS, _HIDDEN, _COLUMNS),
        ]
        layer_ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.vocabulary = vocabulary
        self.weights = (
            np.zeros(layer_ends[-1], np.float32) if weights is None else weights.copy()
        )
        layers = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, layer_ends), shapes)
        )
        self.embeddings, self.to_hidden, self.to_row, self.to_column = layers
        self.dense = self.weights[layer_ends[0] :]
        if weights is None:
            rng = np.random.default_rng(0)
            self.embeddings[:] = rng.normal(0, 0.1, self.embeddings.shape)
            self.to_hidden[:] = rng.normal(
                0, 2 / np.sqrt(len(self.to_hidden)), self.to_hidden.shape
            )
            cell_counts = vocabulary.cell_counts.reshape(_ROWS, _COLUMNS) + 1e-9
            self.to_row[-1] = np.log(cell_counts.sum(axis=1) / cell_counts.sum())
            self.to_column[:, -1] = np.log(
                cell_counts / cell_counts.sum(axis=1, keepdims=True)
            )

    def _forward(self, ids: np.ndarray, positions: np.ndarray) -> _Activations:
        cells = self.vocabulary.cell[ids[positions]]
        order = np.argsort(cells, kind="stable")
        rows, columns = np.divmod(cells[order], _COLUMNS)
        bounds = np.searchsorted(rows, np.arange(_ROWS + 1)).tolist()
        spans = [
            (row, slice(start, end))
            for row, (start, end) in enumerate(zip(bounds, bounds[1:]))
            if end > start
        ]
        context = ids[positions[order, None] + _NEIGHBOUR_OFFSETS]
        inputs = self.embeddings.take(context, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ self.to_hidden)
        hidden[:, -1] = 1
        column_logits = np.empty((len(positions), _COLUMNS), hidden.dtype)
        for row, span in spans:
            np.dot(hidden[span], self.to_column[row], out=column_logits[span])
        probs = (_softmax(hidden @ self.to_row), _softmax(column_logits))
        indices = np.arange(len(positions))
        return _Activations(
            order,
            spans,
            context,
            inputs,
            hidden,
            *probs,
            (indices, rows),
            (indices, columns)
        )

    def log_probabilities(self, tokens: Pieces) -> np.ndarray:
        """Return the natural log probability of each token given its context.

        OOV words are assumed to occur `mean_rare_count` times. Add `log(count / mean_rare_count)` for the exact value.
        """
        return self.log_probabilities_at(*self.vocabulary.stream(tokens))

    def log_probabilities_at(
        self, ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        log_probs = self.vocabulary.log_within_cell[ids[positions]]
        for start in range(0, len(positions), _BATCH_SIZE):
            outputs = self._forward(ids, positions[start : start + _BATCH_SIZE])
            probs = (
                outputs.row_chances[outputs.true_row].astype(float)
                * outputs.column_chances[outputs.true_column]
            )
            log_probs[start + outputs.order] += np.log(probs)
        return log_probs

    def gradients(
        self, ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate the summed loss and return the `dense` gradient, context ids and their embedding gradients."""
        outputs = self._forward(ids, positions)
        row_error = outputs.row_chances
        column_error = outputs.column_chances
        row_error[outputs.true_row] -= 1
        column_error[outputs.true_column] -= 1
        to_column_grad = np.zeros_like(self.to_column)
        hidden_error = row_error @ self.to_row.T
        for row, span in outputs.spans:
            np.dot(outputs.hidden[span].T, column_error[span], out=to_column_grad[row])
            hidden_error[span] += column_error[span] @ self.to_column[row].T
        hidden_error *= 1 - outputs.hidden * outputs.hidden
        layer_grads = (
            outputs.inputs.T @ hidden_error,
            outputs.hidden.T @ row_error,
            to_column_grad,
        )
        return (
            np.concatenate(layer_grads, axis=None),
            outputs.context,
            hidden_error @ self.to_hidden.T,
        )


class Trainer:
    """Trains the dense layers with Adam and the embeddings with SGD, using lower learning rates for frequent words."""

    def __init__(self, network: WindowNetwork):
        self.network = network
        self.random = np.random.default_rng(0)
        self.steps = 0
        self.mean = np.zeros_like(network.dense)
        self.square = np.zeros_like(network.dense)

    def _batches(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        shuffled = self.random.permutation(positions)
        return (
            shuffled[start : start + _BATCH_SIZE]
            for start in range(0, len(positions), _BATCH_SIZE)
        )

    def learn(self, tokens: Pieces) -> None:
        """Train for one epoch over `tokens`, masking each token once."""
        ids, positions = self.network.vocabulary.stream(tokens)
        counts_per_batch = (
            np.bincount(ids) * _BATCH_SIZE / max(len(positions), _BATCH_SIZE)
        )
        rates = (-_EMBEDDING_RATE / np.maximum(counts_per_batch, 1) ** 0.75).astype(
            np.float32
        )
        for batch in self._batches(positions):
            dense_grad, context, embedding_grads = self.network.gradients(ids, batch)
            self._adam(dense_grad / _BATCH_SIZE)
            context = context.ravel()
            updates = embedding_grads.reshape(-1, _EMBEDDING).T * rates[context]
            for column, update in zip(self.network.embeddings.T, updates):
                np.add.at(column, context, update)

    def _adam(self, gradient: np.ndarray) -> None:
        self.steps += 1
        beta1, beta2 = _ADAM_DECAYS
        # The epsilons stop the moments of unused weights from decaying to subnormal floats, which are very slow.
        self.mean += (1 - beta1) * (gradient + 1e-12 - self.mean)
        self.square += (1 - beta2) * ((np.abs(gradient) + 1e-5) ** 2 - self.square)
        rate = _ADAM_RATE * (1 - beta2**self.steps) ** 0.5 / (1 - beta1**self.steps)
        self.network.dense -= rate * self.mean / np.sqrt(self.square)
