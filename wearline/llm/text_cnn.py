"""A small convolutional text classifier (Kim, 2014), with training and inference in NumPy.

Each word embedding is the sum of a few hashed rows of one table, so no vocabulary is needed and
words that collide in one row still differ in the others. Filters of several widths are convolved
over the full text, and each filter's top activations feed a logistic output unit. Using k-max
pooling (Kalchbrenner et al., 2014) lets the model tolerate one ambiguous word while still flagging
texts that contain several.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

from wearline.defaults import SEED
from wearline.llm.tasks import iter_text_chunks
from wearline.llm.words import HASH_MULTIPLIER, HashSet, Words, mix64

Texts = pa.Array | pa.ChunkedArray

# Inflected forms share the embedding rows of their stem, a prefix of this many bytes.
_STEM_BYTES = 6
_ROWS_PER_KEY = 3
_MAX_TABLE_BITS = 64 // _ROWS_PER_KEY
# Number of windows convolved at a time, regardless of text length.
_SLAB = 2**14


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. The default model takes 32 MB."""

    table_bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.2
    seed: int = SEED


@dataclass
class TextCnn:
    """A binary text classifier with hash embeddings and k-max pooling.

    ``filters`` has shape (filter, tap, dimension) and ``weights`` has shape (filter, top-k rank).
    Taps beyond a filter's width are fixed at zero.
    """

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: Texts, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
        """Minimise cross-entropy on minibatches, using Adam for layers and SGD for embeddings."""
        rng = np.random.default_rng(settings.seed)
        model, tap_mask = cls._untrained(labels, settings, rng)
        if labels.all() or not labels.any():
            return model
        model._start_from(*_fit_noisy_or(texts, labels), rng)
        params = [model.filters, model.filter_bias, model.weights, model.bias]
        optimiser = _Adam(params)
        for step in range(settings.steps):
            batch = rng.integers(len(texts), size=settings.batch_size)
            # Recompute hashes per batch, as they take several times the memory of the texts.
            keys, bounds = word_keys(pa.array([texts[i] for i in batch]))
            gradients, rows, row_grads = model.gradients(keys, bounds, labels[batch])
            gradients[0] *= tap_mask
            decay = 1 - step / settings.steps
            optimiser.step(gradients, settings.learning_rate * decay)
            for column, gradient in zip(model.table.T, row_grads.T):
                np.subtract.at(column, rows, settings.embedding_rate * decay * gradient)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        windows, _ = self._strongest_windows(*word_keys(texts))
        return self._head(windows)[1]

    def gradients(
        self, keys: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean loss, returning (layer gradients, table rows, row gradients)."""
        windows, word_indices = self._strongest_windows(keys, bounds)
        pooled, scores = self._head(windows)
        logit_grads = (scores - labels) / len(labels)
        response_grads = np.multiply.outer(logit_grads, self.weights) * (pooled > 0)
        layer_grads = [
            np.einsum("nfk,nfktd->ftd", response_grads, windows),
            response_grads.sum(axis=(0, 2)),
            np.einsum("n,nfk->fk", logit_grads, pooled),
            logit_grads.sum(keepdims=True),
        ]
        filters = self.filters[:, None]
        active_mask = (
            (word_indices >= 0) & (response_grads != 0)[..., None] & filters.any(axis=3)
        )
        word_grads = (response_grads[..., None, None] * filters)[active_mask].astype(
            self.table.dtype
        )
        rows = self._rows(keys[word_indices[active_mask]])
        return layer_grads, np.concatenate(rows), np.tile(word_grads, (len(rows), 1))

    def to_bytes(self) -> bytes:
        """Serialise the weights in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, stored: bytes) -> TextCnn:
        """Load a model serialised by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(stored), allow_pickle=False))

    @classmethod
    def _untrained(
        cls, labels: np.ndarray, settings: CnnSettings, rng: Generator
    ) -> tuple[TextCnn, np.ndarray]:
        """Return a model that predicts the smoothed prior of label 1, and its mask of valid taps."""
        if settings.table_bits > _MAX_TABLE_BITS:
            raise ValueError(f"table_bits can be {_MAX_TABLE_BITS} at most")
        widths = np.repeat(settings.widths, settings.filters_per_width)
        tap_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        table = rng.standard_normal(
            (2**settings.table_bits, settings.dimensions), np.float32
        )
        table *= 0.01
        filters = (
            rng.normal(0, 0.3, (*tap_mask.shape[:2], settings.dimensions)) * tap_mask
        )
        odds = np.array([(labels.sum() + 0.5) / ((~labels).sum() + 1)])
        weights = np.zeros((len(widths), settings.maxima))
        return (
            cls(table, filters, np.zeros(len(widths)), weights, np.log(odds)),
            tap_mask,
        )

    def _start_from(
        self, keys: np.ndarray, key_probs: np.ndarray, rng: Generator
    ) -> None:
        """Warm-start one embedding dimension from ``key_probs`` and set filters to detect it.

        Max pooling backpropagates only through the selected windows, so the initial selection
        must already be informative.
        """
        for rows in self._rows(keys[:, None]):
            np.add.at(self.table[:, 0], rows, key_probs / _ROWS_PER_KEY)
        self.filters[::2, 0, 0] = 1
        self.weights[:] = rng.normal(0, 0.1, self.weights.shape)
        self.weights[::2] = 0.5

    def _rows(self, keys: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        shifts = np.arange(_ROWS_PER_KEY, dtype=np.uint64) * np.uint64(_MAX_TABLE_BITS)
        return [
            ((key >> shift) & mask).view(np.int64) for key in keys.T for shift in shifts
        ]

    def _strongest_windows(
        self, keys: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings and word indices (-1 for padding) of the top-k windows.

        Both arrays are indexed by (text, filter, rank, tap).
        """
        n_taps = self.filters.shape[1]
        # Pad each text so that windows never span two texts and an empty text has one window.
        word_indices = np.insert(
            np.arange(len(keys)), np.repeat(bounds[1:], n_taps), -1
        )
        starts = bounds[:-1] + n_taps * np.arange(len(bounds) - 1)
        ends = starts + np.diff(bounds) + 1
        # Every rank defaults to the text's last, all-padding window until another scores higher.
        top_indices = np.add.outer(ends - 1, np.zeros(self.weights.shape, np.int64))
        top_values = np.zeros(top_indices.shape, self.table.dtype)
        for offset in range(0, ends[-1], _SLAB):
            responses = self._responses(
                self._vectors(keys, word_indices[offset : offset + _SLAB + n_taps - 1])
            )
            for text_index in np.flatnonzero(
                (starts < offset + _SLAB) & (ends > offset)
            ):
                start = max(starts[text_index] - offset, 0)
                text_responses = responses[:, start : ends[text_index] - offset]
                _update_top_k(
                    top_values[text_index],
                    top_indices[text_index],
                    text_responses,
                    offset + start,
                )
        top_word_indices = word_indices[top_indices[..., None] + np.arange(n_taps)]
        return self._vectors(keys, top_word_indices), top_word_indices

    def _vectors(self, keys: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        vectors = np.zeros((*word_indices.shape, self.table.shape[1]), self.table.dtype)
        is_word = word_indices >= 0
        selected_keys = keys.take(word_indices[is_word], axis=0)
        vectors[is_word] = sum(
            self.table.take(rows, axis=0) for rows in self._rows(selected_keys)
        )
        return vectors

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the convolution by applying every filter to every sliding window of vectors."""
        flat_filters = self.filters.reshape(len(self.filters), -1).astype(vectors.dtype)
        windows = sliding_window_view(vectors.ravel(), flat_filters.shape[1])[
            :: vectors.shape[1]
        ]
        return flat_filters @ np.ascontiguousarray(windows).T

    def _head(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        responses = (windows * self.filters[:, None]).sum(axis=(3, 4))
        pooled = np.maximum(responses + self.filter_bias[:, None], 0)
        logits = (pooled * self.weights).sum(axis=(1, 2)) + self.bias
        return pooled, np.exp(-np.logaddexp(0, -logits))


def _update_top_k(
    top_values: np.ndarray, top_indices: np.ndarray, responses: np.ndarray, first: int
) -> None:
    """Merge ``responses``, starting at window index ``first``, into each filter's top k in place."""
    filter_indices = np.arange(len(top_values))
    k = top_values.shape[1]
    candidates = np.hstack([top_values, responses])
    selected = np.empty_like(top_indices)
    for rank in range(k):
        selected[:, rank] = max_indices = candidates.argmax(axis=1)
        top_values[:, rank] = candidates[filter_indices, max_indices]
        candidates[filter_indices, max_indices] = -np.inf
    previous_indices = top_indices[filter_indices[:, None], selected % k]
    top_indices[:] = np.where(selected < k, previous_indices, first + selected - k)


class _Adam:
    def __init__(self, params: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-4)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) pair for each word, and the word offsets of the texts."""
    words = Words.folded(texts)
    return (
        np.column_stack(
            [words.hashes, mix64(words.stems(_STEM_BYTES) + HASH_MULTIPLIER)]
        ),
        words.bounds,
    )


def _fit_noisy_or(
    texts: Texts, labels: np.ndarray, rounds: int = 30, smoothing: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate, for each key in a positive text, the probability that it alone causes label 1.

    The noisy-OR model is fitted by expectation maximisation, so a word is explained away when it
    co-occurs with one that accounts for the label. ``smoothing`` is a pseudocount of negative texts
    containing each key. A stem counts once per distinct form in a text, so multiple forms are
    stronger evidence.
    """
    positives = list(_keys_of_distinct_words(texts.filter(labels)))
    candidate_keys = HashSet(np.concatenate(positives))
    doc_freqs = np.full(len(candidate_keys.hashes), smoothing)
    for keys in _keys_of_distinct_words(texts):
        np.add.at(doc_freqs, candidate_keys.find(keys)[1], 1.0)
    key_indices = np.concatenate([candidate_keys.find(keys)[1] for keys in positives])
    text_indices = np.repeat(
        np.arange(len(positives)), [len(keys) for keys in positives]
    )
    key_probs = np.full(len(doc_freqs), 0.01)
    for _ in range(rounds):
        text_probs = -np.expm1(
            np.bincount(text_indices, np.log1p(-key_probs)[key_indices])
        )
        key_probs = (
            key_probs
            * np.bincount(key_indices, 1 / text_probs[text_indices], len(key_probs))
            / doc_freqs
        )
    return candidate_keys.hashes, key_probs


def _keys_of_distinct_words(texts: Texts) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(texts):
        keys, bounds = word_keys(pa.chunked_array(chunk).combine_chunks())
        for text_keys in np.split(keys, bounds[1:-1]):
            _, unique_indices = np.unique(text_keys[:, 0], return_index=True)
            yield text_keys[unique_indices].ravel()
