"""Filter documents by quality using two fixed rules and rules learned from labelled statistics."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.statistics import hash_uniform
from wearline.llm.decision_list import DecisionList
from wearline.llm.frames import bounded_sample, with_struct_fields
from wearline.llm.tasks import map_texts
from wearline.llm.words import HASH_MULTIPLIER, HashSet, Words, byte_class
from wearline.runtime import materialize_as_parquet

REPEAT_WINDOW = 8

# Patterns for character counts. Each UTF-8 code point has exactly one byte outside 0x80-0xBF.
_CHARACTER_PATTERNS = {
    "word_chars": rb"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": rb"[#*$%&|<>]",
    "n_capitals": rb"[A-Z]",
    "n_digits": rb"[0-9]",
    "n_stops": rb"[.,;:]",
    "n_exclamations": rb"[!?]",
}
_CHARACTER_CLASSES = {
    name: byte_class(pattern) for name, pattern in _CHARACTER_PATTERNS.items()
}
STATISTICS = (
    "n_words",
    *_CHARACTER_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_doubled_words",
)

# Rule features other than word count. Ratios are comparable across short and long texts.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text`` (all 0 if null or empty).

    Words are delimited by ASCII whitespace. Only non-blank lines are counted, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by an
    8-gram that occurs more than once in the text. Short words have at most 3 bytes, and doubled
    words equal the preceding word.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_struct_fields(
        docs, map_texts(F.col("text"), _compute_statistics, schema)
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DecisionList:
    """Learn rules that detect documents with quality 0 in ``labels`` (doc_id, quality).

    Collects a hash-based sample of at most ``max_examples`` labelled rows. Null labels and ids are
    ignored, and an id with conflicting labels counts as low quality. No rules are learned unless
    both classes are present.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("poor")).dropna()
    )
    labelled = materialize_as_parquet(
        statistics.select("doc_id", *STATISTICS)
        .join(doc_labels, "doc_id")
        .select(
            hash_uniform("doc_id", *STATISTICS).alias("draw"),
            "poor",
            *(value.alias(name) for name, value in _feature_columns().items()),
        )
    )
    sample = (
        bounded_sample(labelled, F.col("draw"), max_examples).toArrow().sort_by("draw")
    )
    features = {name: sample[name].to_numpy() for name in _feature_columns()}
    return DecisionList.learn(features, sample["poor"].to_numpy())


def apply_quality_rules(
    statistics: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive), the learned ``rule`` that fired, and ``kept``.

    Rows are evaluated independently, so duplicates, null ids and empty tables need no special
    handling. Null and empty texts count as too short.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flagged = statistics.withColumns(
        {"base_failed": base_failed, "rule": rules.fired(_feature_columns())}
    )
    return flagged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.zeroifnull(F.try_divide(*operands))
        for name, operands in _RATIOS.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **ratios}


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def count_per_text(
        selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[selection], weights, len(texts))

    contents = [words.data[start:end] for start, end in pairwise(words.byte_bounds)]
    byte_counts = np.array(
        [np.bincount(content, minlength=256) for content in contents]
    )
    lines_per_text = [
        list(filter(bytes.strip, content.tobytes().split(b"\n")))
        for content in contents
    ]
    # Salt hashes with the text index so that a single sort finds the duplicates within each text.
    salts = words.owners.view(np.uint64) * HASH_MULTIPLIER
    ngram_starts, ngram_hashes = words.runs(REPEAT_WINDOW)
    repeat_starts = ngram_starts[
        _find_duplicate_indices(ngram_hashes + salts[ngram_starts])
    ]
    salted_hashes = words.hashes + salts
    columns = {
        "n_words": words.counts,
        **{
            name: byte_counts[:, mask].sum(axis=1)
            for name, mask in _CHARACTER_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": count_per_text(
            repeat_starts, np.diff(repeat_starts, append=np.inf).clip(0, REPEAT_WINDOW)
        ),
        "n_short_words": count_per_text(words.ends - words.starts <= 3),
        "n_doubled_words": count_per_text(
            np.flatnonzero(salted_hashes[1:] == salted_hashes[:-1])
        ),
    }
    arrays = [np.asarray(columns[name], np.int64) for name in STATISTICS]
    return pa.StructArray.from_arrays(arrays, STATISTICS)


def _find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once."""
    sorted_hashes = np.sort(hashes)
    indices, _ = HashSet(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ).find(hashes)
    return indices
