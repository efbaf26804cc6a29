"""Tests for vectorised word splitting and hashing against a regex reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from wearline.llm.tasks import iter_text_chunks
from wearline.llm.words import HashSet, Words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "😀",
    "\x00",
    " ",
    "\n",
    "\x0b",
    " ",
    "a" * 7,
    "a" * 40,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


def decode_words(words: Words) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


def assert_one_to_one(hashes, values):
    assert (
        len(set(zip(hashes, values, strict=True)))
        == len(set(hashes))
        == len(set(values))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_word_and_ngram_hashes_are_one_to_one(texts, n):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert decode_words(words) == sum(expected, [])
    assert_one_to_one(words.hashes, decode_words(words))
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in expected
        for i in range(len(tokens) - n + 1)
    ]
    assert_one_to_one(words.runs(n)[1], ngrams)


def test_normalisation_ignores_case_and_punctuation_and_preserves_offsets():
    text = "«ÉTÉ» — it’s Über-gut。42"
    words = Words.folded(pa.array(["", text]))
    assert decode_words(words) == ["été", "it", "s", "über", "gut", "42"]
    [(start, end)] = words.characters(1, np.array([3]), np.array([4]))
    assert text[start:end] == "Über-gut"


def test_chunks_contain_each_text_exactly_once_without_splitting():
    texts = ["a" * 50, "", "b", "c" * 7, "d" * 9, ""]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 10)]
    assert sum(chunks, []) == texts and all(
        len("".join(chunk[:-1])) < 10 for chunk in chunks
    )


def test_hash_set_finds_only_its_members():
    hashes = np.array([2**63, 5, 2**63 + 1, 2**64 - 1], np.uint64)
    assert [indices.tolist() for indices in HashSet(hashes[:2]).find(hashes)] == [
        [0, 1],
        [1, 0],
    ]
    assert len(HashSet(hashes[:0]).find(hashes)[0]) == 0
