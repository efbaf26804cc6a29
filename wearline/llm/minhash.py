"""Executor-side near-duplicate detection: MinHash sketching and per-tile similarity joins."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wearline.defaults import SEED
from wearline.llm.words import (
    HASH_MULTIPLIER,
    Words,
    to_list_array,
    lengths_to_offsets,
    distinct_per_text,
    mix64,
)

SKETCH_SCHEMA = "fingerprint binary, n_shingles long, signature array<long>"
SKETCH_WITH_SHINGLES_SCHEMA = f"{SKETCH_SCHEMA}, shingles array<long>"

# Number of pairs counted per batch, which bounds the size of a task's working arrays.
_PAIRS_PER_BATCH = 2**18
# A posting list is long if it has more than N rows and more than 1/N of all rows, for this N.
_LONG_LIST_SHARE = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash for finding texts whose shingle sets have Jaccard similarity of at least ``percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle is the 64-bit hash of
    ``shingle_words`` consecutive words, or of all words in a shorter text. A pair is a candidate
    if its signatures agree in at least ``min_matches`` of their ``coordinates``. The false negative
    rate for a pair exactly at the threshold is below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6
    seed: int = SEED

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, a percent up to 100 and enough coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest coordinate match threshold that meets ``miss_rate``, by the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def sketch(self, texts: pa.Array, with_set: bool = False) -> pa.Array:
        """Return each shingle set's 128-bit fingerprint (null if empty), size and signature."""
        shingles, offsets = self._shingle_sets(texts)
        shingle_sets = (
            shingles[start:end] for start, end in pairwise(offsets.tolist())
        )
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ]
        signatures = self._signatures(shingles, offsets).ravel()
        fields = {
            "fingerprint": pa.array(digests, pa.binary()),
            "n_shingles": pa.array(np.diff(offsets)),
            "signature": to_list_array(
                signatures, np.arange(len(offsets)) * self.coordinates
            ),
        }
        if with_set:
            fields["shingles"] = to_list_array(shingles.view(np.int64), offsets)
        return pa.StructArray.from_arrays(fields.values(), fields)

    def token(self, value, coordinate):
        """Encode a value and coordinate as a token; ``token % coordinates`` is the coordinate."""
        return value - value % self.coordinates + coordinate

    def similar(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        starts, hashes = words.runs(self.shingle_words)
        offsets = np.searchsorted(starts, words.bounds)
        short_rows = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_text_hashes = [
            xxhash.xxh3_64_intdigest(words.hashes[start:end])
            for start, end in zip(
                words.bounds[short_rows], words.bounds[short_rows + 1]
            )
        ]
        hashes = np.insert(
            hashes, offsets[short_rows], np.array(short_text_hashes, np.uint64)
        )
        return distinct_per_text(
            hashes, offsets + np.searchsorted(short_rows, np.arange(len(offsets)))
        )

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a 62-bit minimum hash per text and coordinate using affine permutations.

        With 32 bits, unrelated texts would collide in most posting lists once there are tens of
        millions of texts.
        """
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        hashes = mix64(shingles)
        coefficients = mix64(
            np.arange(1, 2 * self.coordinates + 1, dtype=np.uint64) * HASH_MULTIPLIER
            + self.seed
        )
        min_hashes = np.empty((self.coordinates, len(nonempty_rows)), np.uint64)
        starts = offsets[nonempty_rows]
        permuted = np.empty_like(hashes)
        for row, (factor, shift) in zip(
            min_hashes, coefficients.reshape(-1, 2) | np.uint64(1)
        ):
            np.multiply(hashes, factor, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(offsets) - 1, self.coordinates), np.int64)
        signatures[nonempty_rows] = min_hashes.T >> np.uint64(2)
        return signatures


class _InvertedLists:
    """Inverted index from items to rows. Row ``i`` has the next ``sizes[i]`` entries of ``items``.

    As in DivideSkip (Li, Lu and Lu, 2008), only short posting lists are merged. The few long ones
    are stored as matrix columns, so one matrix product probes them for many rows at once.
    """

    def __init__(self, items: np.ndarray, sizes: np.ndarray):
        order = np.argsort(items, kind="stable")
        self._postings = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        starts = np.flatnonzero(np.append(True, np.diff(items[order]) != 0))
        lengths = np.diff(starts, append=len(items))
        is_long = lengths > max(len(sizes) // _LONG_LIST_SHARE, _LONG_LIST_SHARE)
        in_long_list = np.repeat(is_long, lengths)
        self._long = np.zeros((len(sizes), is_long.sum()), np.float32)
        columns = np.repeat(np.arange(is_long.sum()), lengths[is_long])
        self._long[self._postings[in_long_list], columns] = 1

        list_starts = np.repeat(starts, lengths)
        positions = np.flatnonzero(
            ~in_long_list & (list_starts < np.arange(len(items)))
        )
        positions = positions[np.argsort(self._postings[positions], kind="stable")]
        self._rows = self._postings[positions]
        self._heads = list_starts[positions]
        self._n_earlier = positions - self._heads

    def shared(self, start: int, end: int) -> np.ndarray:
        """Return a matrix where ``[i - start, j]`` counts the items shared by rows ``j < i``."""
        counts = (self._long[start:end] @ self._long[:end].T).astype(np.int64)
        entries = np.arange(*np.searchsorted(self._rows, [start, end]))
        batch_ids = np.cumsum(self._n_earlier[entries]) // _PAIRS_PER_BATCH
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids)) + 1):
            lengths = self._n_earlier[batch]
            offsets = lengths_to_offsets(lengths)
            positions = np.repeat(
                self._heads[batch] - offsets[:-1], lengths
            ) + np.arange(offsets[-1])
            flat_indices = (
                np.repeat((self._rows[batch] - start) * end, lengths)
                + self._postings[positions]
            )
            np.add.at(counts.ravel(), flat_indices, 1)
        return counts


class Tile:
    """A block of documents with ``signature`` and ``shingles``, processed in a single task.

    Documents are indexed by their (coordinate, value) pairs, and those that share enough posting
    lists become candidate pairs. Candidates that are not already connected are verified against
    their full shingle sets. Both steps run in batches: in a large group of edited copies, nearly
    all pairs are candidates and few are matches, so checking them one by one would be too slow.
    """

    def __init__(self, sketches: pa.Table, minhash: MinHash):
        self._minhash = minhash
        signatures = (
            pc.list_flatten(sketches["signature"]).to_numpy().reshape(len(sketches), -1)
        )
        tokens = minhash.token(signatures, np.arange(minhash.coordinates))
        self._tokens = _InvertedLists(
            tokens.ravel(), np.full(len(sketches), minhash.coordinates)
        )
        self._sizes = (
            pc.list_value_length(sketches["shingles"]).to_numpy().astype(np.int64)
        )
        self._shingles = _InvertedLists(
            pc.list_flatten(sketches["shingles"]).to_numpy(), self._sizes
        )

    def connect(self, n_reference: int = 0, n_connected: int = 0) -> np.ndarray:
        """Return each row's connected component label in the graph of verified matches.

        The first ``n_reference`` rows need not be compared with each other, and the first
        ``n_connected`` rows are already known to be connected.
        """
        labels = np.arange(len(self._sizes))
        labels[:n_connected] = 0
        batch_starts = range(
            max(n_reference, 1), len(labels), math.ceil(_PAIRS_PER_BATCH / len(labels))
        )
        for start, end in pairwise([*batch_starts, len(labels)]):
            candidates = self._tokens.shared(start, end) >= self._minhash.min_matches
            candidates &= labels[start:end, None] != labels[:end]
            batch_rows, dst = np.nonzero(np.tril(candidates, start - 1))
            if len(batch_rows):
                src = batch_rows + start
                overlaps = self._shingles.shared(start, end)[batch_rows, dst]
                is_match = self._minhash.similar(
                    overlaps, self._sizes[src], self._sizes[dst]
                )
                labels = _merge_components(labels, src[is_match], dst[is_match])
        return labels


def _merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along (``src``, ``dst``) edges, labelling each by its lowest row index."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
