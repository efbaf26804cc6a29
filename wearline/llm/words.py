"""Vectorised word splitting and word n-gram hashing on the Arrow buffer of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a 256-entry mask of the byte values that match the single-byte ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def distinct_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's hashes, and return them with their new offsets."""
    hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` spans the words from ``bounds[t]`` up to
    ``bounds[t + 1]``, and the bytes from ``byte_bounds[t]`` up to an appended newline.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_class: np.ndarray = NOT_SPACE) -> Words:
        """Split texts into maximal runs of bytes in the byte class ``word_class``."""
        data, byte_bounds = _newline_terminated_bytes(texts)
        return cls._from_mask(data, byte_bounds, word_class.take(data))

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase words, without ASCII, Latin-1, general or CJK punctuation."""
        data, byte_bounds = _newline_terminated_bytes(pc.utf8_lower(texts))
        word_mask = ALPHANUMERIC.take(data)
        lead_idx = np.flatnonzero(data >= 0xC2)
        lead_byte = data[lead_idx]
        next_byte = data[lead_idx + 1]
        two_byte_idx = lead_idx[lead_byte == 0xC2]
        three_byte_idx = lead_idx[
            ((lead_byte == 0xE2) | (lead_byte == 0xE3)) & (next_byte == 0x80)
        ]
        word_mask[two_byte_idx[:, None] + np.arange(2)] = False
        word_mask[three_byte_idx[:, None] + np.arange(3)] = False
        return cls._from_mask(data, byte_bounds, word_mask)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._hashed(self.ends - self.starts)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``n_bytes`` of each word."""
        return self._hashed(np.minimum(self.ends - self.starts, n_bytes))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every word n-gram within a single text."""
        n_ngrams = max(len(self.starts) - n + 1, 0)
        hashes = self.hashes[:n_ngrams].copy()
        for offset in range(1, n):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes[offset : n_ngrams + offset]
        ngram_starts = np.flatnonzero(self.owners[:n_ngrams] == self.owners[n - 1 :])
        return ngram_starts, hashes[ngram_starts]

    def characters(
        self, text_idx: int, first: np.ndarray, last: np.ndarray
    ) -> list[list[int]]:
        """Convert a text's word spans, ``first`` to ``last``, to [start, end) in code points."""
        start, end = self.byte_bounds[text_idx : text_idx + 2]
        continuation_idx = np.flatnonzero((self.data[start:end] & 0xC0) == 0x80)
        spans = np.column_stack([self.starts[first], self.ends[last]]) - start
        return (spans - np.searchsorted(continuation_idx, spans)).tolist()

    def _hashed(self, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(prefixes + lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for word, start in zip(pending, self.starts[pending]):
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word]]
            )
        return hashes


def _newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, with a newline separator after each.

    Eight more newlines pad the buffer so that any word can be read eight bytes at a time.
    """
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(texts, empty, newline))
    return np.concatenate([data, np.full(8, ord("\n"), np.uint8)]), offsets


class HashSet:
    """Sorted distinct hashes with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = min(len(self.hashes).bit_length() + 6, 25)
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(2**bits, bool)
        self._flags[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` found in the set, and their ranks within it."""
        candidates = np.flatnonzero(
            self._flags.take((hashes >> self._shift).view(np.int64))
        )
        ranks = np.searchsorted(self.hashes, hashes[candidates])
        found = self.hashes.take(ranks, mode="clip") == hashes[candidates]
        return candidates[found], ranks[found]
