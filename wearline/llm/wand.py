"""Block-max WAND (Ding and Suel, 2011): find all inverted index entries reaching a minimum score.

The queries in a batch advance in lockstep, so each round of pivot selection, checking and skipping
takes only a few vectorised operations over all their cursors.
"""

import numpy as np

from wearline.llm.words import HashSet, lengths_to_offsets


class BlockMaxIndex:
    """Posting lists of (entry, integer impact) by term hash, with per-list and per-block maxima."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block: int = 16,
    ):
        self.terms = HashSet(terms)
        # Every posting list ends with the sentinel entry ``_end``, where exhausted cursors stop.
        self._end = int(entries.max(initial=-1)) + 1
        list_ids = np.arange(len(self.terms.hashes))
        keys = np.concatenate(
            [
                self._key(self.terms.find(terms)[1], entries),
                self._key(list_ids, self._end),
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([impacts, np.zeros_like(list_ids)])[order]
        term, self._entries = np.divmod(self._keys, self._end + 1)
        self._list_starts = lengths_to_offsets(np.bincount(term))[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - self._list_starts[term]) % block == 0
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last_key = np.maximum.reduceat(self._keys, block_starts)
        self._block_last_entry = np.maximum.reduceat(self._entries, block_starts)

    def search(self, query: np.ndarray, term: np.ndarray, threshold: int) -> np.ndarray:
        """Return (query, entry, score) rows scoring at least ``threshold``, which must be positive.

        Query ``query[i]`` contains the term at index ``term[i]`` of ``terms``. Duplicate terms in a
        query count once.
        """
        n_terms = max(len(self._list_max), 1)
        pairs = np.sort(query * n_terms + term)
        query, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)
        cursor = self._list_starts[term]
        hits = [np.empty((0, 3), np.int64)]
        while len(query):
            order = np.argsort(self._key(query, self._entries[cursor]), kind="stable")
            term, cursor = term[order], cursor[order]
            is_query_start = np.diff(query, prepend=-1) > 0
            query_starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1
            pivot = self._pivots(term, cursor, query_starts, query_idx, threshold)
            cursor, score = self._advance(
                term, cursor, query_starts, query_idx, pivot, threshold
            )
            hits.append(
                np.column_stack([query[query_starts], pivot, score])[score >= threshold]
            )
            is_active = (pivot[query_idx] < self._end) & (
                self._entries[cursor] < self._end
            )
            query = query[is_active]
            term = term[is_active]
            cursor = cursor[is_active]
        return np.concatenate(hits)

    def _key(self, major: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return major * (self._end + 1) + entry

    def _pivots(
        self, term, cursor, query_starts, query_idx, threshold: int
    ) -> np.ndarray:
        """Return each query's first entry whose cumulative upper bound reaches the threshold."""
        cumulative_bound = np.cumsum(self._list_max[term])
        preceding_bound = (
            cumulative_bound[query_starts] - self._list_max[term[query_starts]]
        )
        meets_threshold = cumulative_bound - preceding_bound[query_idx] >= threshold
        return np.minimum.reduceat(
            np.where(meets_threshold, self._entries[cursor], self._end), query_starts
        )

    def _advance(
        self, term, cursor, query_starts, query_idx, pivot, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score each pivot if its block-max bound reaches the threshold, or skip its blocks."""
        entry = self._entries[cursor]
        leading = np.flatnonzero(
            (entry <= pivot[query_idx]) & (pivot[query_idx] < self._end)
        )
        term = term[leading]
        query_idx = query_idx[leading]
        block = np.searchsorted(self._block_last_key, self._key(term, pivot[query_idx]))
        is_candidate = (
            np.bincount(query_idx, self._block_max[block], len(query_starts))
            >= threshold
        )
        entry[leading] = np.minimum(self._block_last_entry[block] + 1, self._end)
        target = np.where(is_candidate, pivot, np.minimum.reduceat(entry, query_starts))
        next_cursor = np.searchsorted(self._keys, self._key(term, target[query_idx]))
        on_pivot = self._entries[next_cursor] == pivot[query_idx]
        score = np.bincount(
            query_idx, self._impacts[next_cursor] * on_pivot, len(query_starts)
        )
        cursor[leading] = next_cursor + on_pivot
        return cursor, score.astype(np.int64)
