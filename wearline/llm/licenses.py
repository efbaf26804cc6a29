"""Detect licence statements using prioritised signature rules.

A keyword prefilter over word hashes selects the few candidate rules for each text, so most texts
skip regex matching entirely. Overlapping detections are then resolved by priority and
containment, so that "CC BY-NC 4.0" is not also reported as the far more permissive "CC BY".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wearline.llm import license_rules
from wearline.llm.frames import with_struct_fields
from wearline.llm.tasks import map_texts, broadcast_by_value
from wearline.llm.words import ALPHANUMERIC, HashSet, Words, lengths_to_offsets

CONTAINED, OUTRANKED = "contained", "outranked"

_DETECTION_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("pattern", pa.string()),
        ("confidence", pa.float64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("suppressed", pa.string()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("detections", pa.list_(_DETECTION_TYPE))]
)


@dataclass(frozen=True)
class Signature:
    """A detection rule (see ``license_rules``). ``confidence`` is also used as its priority."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def parse_signatures(rules_text: str, confidence: float) -> list[Signature]:
    """Parse one signature from each line of label, keywords and pattern."""
    rows = (line.split(maxsplit=2) for line in rules_text.strip().splitlines())
    return [
        Signature(label, tuple(keywords.split("/")), pattern, confidence)
        for label, keywords, pattern in rows
    ]


SIGNATURES = (
    *parse_signatures(license_rules.TAG_RULES, 1.0),
    *parse_signatures(license_rules.LICENSE_TEXT_RULES, 0.97),
    *parse_signatures(license_rules.URL_RULES, 0.95),
    *parse_signatures(license_rules.VERSIONED_NAME_RULES, 0.9),
    *parse_signatures(license_rules.NAME_RULES, 0.75),
    *parse_signatures(license_rules.RIGHTS_STATEMENT_RULES, 0.6),
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words`` and ``detections``, an array of all matches in ``text`` ordered by position.

    Each detection has its rule's label, pattern and confidence, zero-based first_word and last_word
    indices, and start and end offsets in code points. ``suppressed`` is null for an accepted
    detection, "contained" if it lies within an accepted detection of equal or higher priority, and
    "outranked" if it overlaps one of higher priority. Ties on the same span go to the earlier rule.

    Null and empty texts have no words or detections. Rows are scanned independently, so duplicates,
    null ids and empty DataFrames need no special handling.
    """
    scanner = broadcast_by_value(docs.sparkSession, _LicenseScanner(signatures))
    scan_result = map_texts(
        F.col("text"),
        lambda texts: scanner.value.scan(texts),
        from_arrow_type(_SCAN_RESULT_TYPE),
    )
    return with_struct_fields(docs, scan_result)


class _LicenseScanner:
    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{sig.pattern})(?= )".encode()) for sig in signatures
        ]
        keyword_rules = [
            (word, rule_id)
            for rule_id, sig in enumerate(signatures)
            for word in sig.keywords
        ]
        keywords = Words.of(
            pa.array([word for word, _ in keyword_rules], pa.string()), ALPHANUMERIC
        )
        if (keywords.counts != 1).any():
            raise ValueError("Every keyword must be one word")
        self._keywords = HashSet(keywords.hashes)
        self._rules_of = defaultdict(set)
        for keyword_id, (_, rule_id) in zip(
            self._keywords.find(keywords.hashes)[1].tolist(), keyword_rules
        ):
            self._rules_of[keyword_id].add(rule_id)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and detections for each text."""
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
        rules_by_text = defaultdict(set)
        positions, keyword_ids = self._keywords.find(words.hashes)
        for text_idx, keyword_id in set(
            zip(words.owners[positions].tolist(), keyword_ids.tolist())
        ):
            rules_by_text[text_idx] |= self._rules_of[keyword_id]
        detections = [
            self._detect(words, i, rules_by_text[i]) if i in rules_by_text else []
            for i in range(len(texts))
        ]
        columns = [words.counts, pa.array(detections, pa.list_(_DETECTION_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_SCAN_RESULT_TYPE))

    def _detect(self, words: Words, text_idx: int, rule_ids: set[int]) -> list[tuple]:
        text_bytes = words.data[slice(*words.byte_bounds[text_idx : text_idx + 2])]
        tokens = (
            np.where(ALPHANUMERIC[text_bytes], text_bytes, ord(" ")).tobytes().split()
        )
        normalized = b" ".join([b"", *tokens, b""])
        offsets = lengths_to_offsets([len(token) + 1 for token in tokens])
        matches = sorted(
            (*np.searchsorted(offsets, match.span()).tolist(), rule_id)
            for rule_id in rule_ids
            for match in self._patterns[rule_id].finditer(normalized)
        )
        if not matches:
            return []
        starts, ends, _ = np.array(matches).T + words.bounds[text_idx]
        spans = words.characters(text_idx, starts, ends - 1)
        reasons = self._suppress(matches, len(tokens))
        detections = []
        for (start, end, rule_id), span in zip(matches, spans):
            signature = self._signatures[rule_id]
            reason = reasons.get((start, end, rule_id))
            rule_fields = (signature.label, signature.pattern, signature.confidence)
            detections.append((*rule_fields, start, end - 1, *span, reason))
        return detections

    def _suppress(
        self, matches: list[tuple[int, int, int]], n_words: int
    ) -> dict[tuple, str]:
        """Map each suppressed (start word, end word, rule id) match to its suppression reason.

        Matches are processed by descending confidence, then descending length.
        """

        def sort_key(match: tuple[int, int, int]) -> tuple:
            start, end, rule_id = match
            return -self._signatures[rule_id].confidence, start - end, rule_id

        # For each word, track the maximum end and priority of the accepted detections covering it.
        max_end = np.zeros(n_words, np.int64)
        priority = np.zeros(n_words)
        reasons = {}
        for start, end, rule_id in sorted(matches, key=sort_key):
            confidence = self._signatures[rule_id].confidence
            if max_end[start] >= end:
                reasons[start, end, rule_id] = CONTAINED
            elif priority[start:end].max() > confidence:
                reasons[start, end, rule_id] = OUTRANKED
            else:
                max_end[start:end] = np.maximum(max_end[start:end], end)
                priority[start:end] = confidence
        return reasons
