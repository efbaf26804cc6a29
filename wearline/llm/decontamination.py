"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap.

Spark builds an inverted index of the benchmark items, using word bigrams as terms. Each document
passage is a query: block-max WAND retrieves all items above a score threshold, and each candidate
is verified by its question and answer overlap. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wearline.llm.frames import unique_column_name, with_struct_fields
from wearline.llm.tasks import map_texts, broadcast_by_value
from wearline.llm.wand import BlockMaxIndex
from wearline.llm.words import Words, to_list_array
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize_as_parquet

_FULL_SCORE = 2**20
_LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("score", pa.float64()),
        ("question_overlap", pa.float64()),
        ("answer_overlap", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_LEAK_ARRAY_TYPE = from_arrow_type(pa.list_(_LEAK_TYPE))


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. Matching ignores case and punctuation.

    Items are indexed in entries of up to ``entry_terms`` terms, each an n-gram of ``term_words``
    words. Passages are twice as long with 50% overlap, so a copied entry is always fully contained
    in one passage. An entry is retrieved when its BM25 score (``k1``, ``b``) is at least
    ``min_score`` times its self-match score.

    An item's word is matched if it belongs to an n-gram of ``run_words`` words that also occurs
    near the passage. A leak requires a matched fraction of at least ``min_overlap`` in the question
    or the answer, and at least ``min_words`` matched words in total. Shorter items must match fully.
    """

    term_words: int = 2
    entry_terms: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.2
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) into (item_id, question, answer).

    If the text has multiple sentences, the last one is treated as the answer.
    """
    text = F.coalesce("text", F.lit(""))
    question = F.regexp_extract(text, r"(?s)^(.*(?:[.?!]\s|\n))(?=\S)", 1)
    question = F.when(question == "", text).otherwise(question)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized ``items`` and BM25 ``postings``, sharded to fit in executor memory."""

    items: DataFrame
    postings: DataFrame
    n_shards: int
    settings: LeakSettings

    @classmethod
    def build(
        cls,
        items: DataFrame,
        settings: LeakSettings = LeakSettings(),
        shard_words: int = 1_000_000,
    ) -> BenchmarkIndex:
        """Build an index from ``items`` (item_id, question, answer).

        Each shard holds about ``shard_words`` words (roughly 100 MB by default) and requires one
        pass over the documents. Term statistics are global, so results don't depend on sharding.
        Null questions and answers are treated as empty, and rows are deduplicated. Items shorter
        than ``run_words`` words are dropped because they could match any text by chance.
        """
        distinct_items = items.select(
            F.col("item_id").cast("long"), "question", "answer"
        ).distinct()
        item_features = with_struct_fields(
            distinct_items,
            _extract_text_features(F.concat_ws(" ", "question", "answer"), settings),
        )
        indexed_items = materialize_as_parquet(
            item_features.where(F.size("runs") > 0).select(
                F.monotonically_increasing_id().alias("item"),
                "item_id",
                _extract_text_features(F.col("question"), settings)["n_words"].alias(
                    "question_words"
                ),
                "n_words",
                "terms",
                "runs",
            )
        )
        n_entries = F.ceil(F.size("terms") / settings.entry_terms)
        sum_exprs = [
            F.zeroifnull(F.sum(column))
            for column in ("n_words", F.size("terms"), n_entries)
        ]
        [(total_words, total_terms, total_entries)] = indexed_items.select(
            *sum_exprs
        ).collect()
        exploded_terms = indexed_items.select(
            "item", (n_entries / F.size("terms")).alias("pace"), F.posexplode("terms")
        )
        entry = F.floor(F.col("pos") * F.col("pace")).alias("entry")
        term_counts = materialize_as_parquet(
            exploded_terms.groupBy("item", entry, F.col("col").alias("term")).count()
        )
        postings = _bm25_postings(
            term_counts, total_entries, total_terms / max(total_entries, 1), settings
        )
        return cls(
            indexed_items,
            materialize_as_parquet(postings),
            max(1, math.ceil(total_words / shard_words)),
            settings,
        )

    def shards(self) -> Iterator[_IndexShard]:
        """Yield the index shards, collecting one at a time to the driver."""
        for shard_id in range(self.n_shards):
            in_shard = F.pmod(F.xxhash64("item"), F.lit(self.n_shards)) == shard_id
            items = self.items.where(in_shard).drop("terms").toArrow().sort_by("item")
            yield _IndexShard(
                items, self.postings.where(in_shard).toArrow(), self.settings
            )


def with_leaks(
    docs: DataFrame, index: BenchmarkIndex, output_col: str = "leaks"
) -> DataFrame:
    """Add an array column with the best match of each item found in ``text``, sorted by item_id.

    A match has item_id, score (1 for a full copy), question_overlap and answer_overlap (null if
    that part has no words), and start and end offsets in code points. Null and empty texts have no
    leaks. Each row's full text is checked independently, so duplicates, null ids and empty tables
    need no special handling.
    """
    matches_col = unique_column_name(docs, "_found")
    docs = docs.withColumn(matches_col, F.array().cast(_LEAK_ARRAY_TYPE))
    for shard_id, shard in enumerate(index.shards()):
        # Materialize between passes so that a task holds only one shard in memory at a time.
        docs = materialize_as_parquet(docs) if shard_id else docs
        docs = docs.withColumn(matches_col, F.concat(matches_col, _leaks(docs, shard)))
    return docs.withColumn(output_col, F.sort_array(matches_col)).drop(matches_col)


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a match, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        with_leaks(docs, index, leaks_col).where(F.size(leaks_col) == 0).drop(leaks_col)
    )


def _leaks(docs: DataFrame, shard: _IndexShard) -> Column:
    broadcast_shard = broadcast_by_value(docs.sparkSession, shard)
    return map_texts(
        F.col("text"),
        lambda texts: broadcast_shard.value.leaks(texts),
        _LEAK_ARRAY_TYPE,
        2**20,
    )


def _extract_text_features(text: Column, settings: LeakSettings) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        words, ngram_arrays = Words.folded(texts), []
        for ngram_size in (settings.term_words, settings.run_words):
            starts, hashes = words.runs(ngram_size)
            ngram_arrays.append(
                to_list_array(
                    hashes.view(np.int64), np.searchsorted(starts, words.bounds)
                )
            )
        return pa.StructArray.from_arrays(
            [words.counts, *ngram_arrays], ["n_words", "terms", "runs"]
        )

    return map_texts(
        text, extract_features, "n_words long, terms array<long>, runs array<long>"
    )


def _bm25_postings(
    term_counts: DataFrame, n_entries: int, mean_length: float, settings: LeakSettings
) -> DataFrame:
    """Compute (item, entry, term, impact), scaling impacts to sum to ``_FULL_SCORE`` per entry."""
    entry_window = Window.partitionBy("item", "entry")
    term_freq = F.col("count")
    doc_freq = F.col("holders")
    doc_frequencies = materialize_as_parquet(
        term_counts.groupBy("term").agg(F.count("*").alias("holders"))
    )
    idf = F.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1
        - settings.b
        + settings.b * F.sum(term_freq).over(entry_window) / max(mean_length, 1.0)
    )
    weight = (
        idf * term_freq * (settings.k1 + 1) / (term_freq + settings.k1 * length_norm)
    )
    impact = F.round(
        _FULL_SCORE * F.col("weight") / F.sum("weight").over(entry_window)
    ).cast("long")
    weighted_terms = lookup_join(term_counts, doc_frequencies, ["term"]).withColumn(
        "weight", weight
    )
    return weighted_terms.select("item", "entry", "term", impact.alias("impact"))


class _Match(NamedTuple):
    n_matched: int
    score: float
    overlaps: tuple[float | None, float | None]
    first_word: int
    last_word: int


class _IndexShard:
    """An in-memory shard of benchmark items and their postings, searched on executors."""

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        ngrams = items["runs"].combine_chunks()
        self._runs = ngrams.values.to_numpy().view(np.uint64)
        self._run_bounds = ngrams.offsets.to_numpy()
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        entry_keys, entry_ids = np.unique(
            (item_indices << 32) + postings["entry"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = entry_keys >> 32
        terms = postings["term"].to_numpy().view(np.uint64)
        self._index = BlockMaxIndex(terms, entry_ids, postings["impact"].to_numpy())

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best verified match of each item in each text."""
        words = Words.folded(texts)
        ngrams = words.runs(self._settings.run_words)
        best_matches = [{} for _ in range(len(texts))]
        for passage_start, entry_id, score in self._retrieve(words).tolist():
            item_idx, matches = (
                self._item_of_entry[entry_id],
                best_matches[words.owners[passage_start]],
            )
            if match := self._verify(words, ngrams, passage_start, item_idx, score):
                matches[item_idx] = max(match, matches.get(item_idx, match))
        leaks = [
            self._report(words, text_idx, matches)
            for text_idx, matches in enumerate(best_matches)
        ]
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    def _retrieve(self, words: Words) -> np.ndarray:
        """Return candidate rows of (index of the passage's first word, entry id, score).

        Passages overlap, so each term occurrence belongs to up to two of them.
        """
        stride = self._settings.entry_terms
        starts, hashes = words.runs(self._settings.term_words)
        in_vocab, term_ids = self._index.terms.find(hashes)
        positions = starts[in_vocab]
        offsets = positions - words.bounds[words.owners[positions]]
        passage_starts = positions - offsets % stride
        has_previous = offsets >= stride
        return self._index.search(
            np.concatenate([passage_starts, passage_starts[has_previous] - stride]),
            np.concatenate([term_ids, term_ids[has_previous]]),
            max(1, round(self._settings.min_score * _FULL_SCORE)),
        )

    def _verify(
        self,
        words: Words,
        ngrams: tuple[np.ndarray, np.ndarray],
        passage_start: int,
        item_idx: int,
        score: int,
    ) -> _Match | None:
        """Check n-gram overlap with the passage, extended on both sides by the item's length."""
        settings = self._settings
        text_idx = words.owners[passage_start]
        item_ngrams = self._runs[
            self._run_bounds[item_idx] : self._run_bounds[item_idx + 1]
        ]
        window_start = max(passage_start - len(item_ngrams), words.bounds[text_idx])
        window_end = min(
            passage_start + 2 * settings.entry_terms + len(item_ngrams),
            words.bounds[text_idx + 1],
        )
        window = slice(*np.searchsorted(ngrams[0], [window_start, window_end]))
        ngram_starts = ngrams[0][window]
        window_ngrams = ngrams[1][window]
        is_matched = (
            np.convolve(
                np.isin(item_ngrams, window_ngrams), np.ones(settings.run_words)
            )
            > 0
        )
        if is_matched.sum() < min(settings.min_words, len(is_matched)):
            return None
        parts = np.split(is_matched, [self._question_words[item_idx]])
        overlaps = tuple(part.mean() if len(part) else None for part in parts)
        if max(overlap or 0 for overlap in overlaps) < settings.min_overlap:
            return None
        match_starts = ngram_starts[np.isin(window_ngrams, item_ngrams)]
        last_word = match_starts[-1] + settings.run_words - 1
        return _Match(
            is_matched.sum(),
            round(score / _FULL_SCORE, 4),
            overlaps,
            match_starts[0],
            last_word,
        )

    def _report(
        self, words: Words, text_idx: int, matches: dict[int, _Match]
    ) -> list[tuple]:
        if not matches:
            return []
        first_words, last_words = np.array(
            [(match.first_word, match.last_word) for match in matches.values()]
        ).T
        return [
            (self._item_ids[item_idx], match.score, *match.overlaps, *span)
            for (item_idx, match), span in zip(
                matches.items(), words.characters(text_idx, first_words, last_words)
            )
        ]
