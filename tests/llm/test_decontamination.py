"""Test block-max WAND against exhaustive scoring, and detection of injected benchmark items."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    folder,
    create_df,
    random_text,
    sample,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from wearline.llm import jobs
from wearline.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    split_items,
    with_leaks,
)
from wearline.llm.wand import BlockMaxIndex
from wearline.runtime import create_local_df

QUESTION = random_text(20, "q")
ANSWER = random_text(12, "a")
ESSAY = random_text(500, "essay")
BENCHMARK_ITEMS = [
    (1, f"{QUESTION}?", ANSWER),
    (1, f"{QUESTION}?", ANSWER),
    (2, ESSAY, None),
    (3, "The highest", "id"),
    (None, None, None),
    *((10 + i, random_text(15, f"q{i}"), random_text(5, f"a{i}")) for i in range(40)),
]


def build(spark, **options) -> BenchmarkIndex:
    items = create_local_df(
        spark, BENCHMARK_ITEMS, "item_id long, question string, answer string"
    )
    return BenchmarkIndex.build(items, **options)


@pytest.fixture(scope="module")
def index(spark):
    return build(spark)


@pytest.mark.parametrize("block", [1, 3, 16])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_search_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(block)
    density = 1 / np.arange(1, 61)
    impacts = rng.integers(1, 100, (200, 60)) * (rng.random((200, 60)) < density)
    queries = rng.random((40, 60)) < 3 * density
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        terms.astype(np.uint64), entries, impacts[entries, terms], block
    )
    query_ids, query_terms = np.tile(np.nonzero(queries), 2)
    indexed, ranks = index.terms.find(query_terms.astype(np.uint64))
    scores = queries @ impacts.T
    expected = [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        expected
        and sorted(index.search(query_ids[indexed], ranks, threshold).tolist())
        == expected
    )


def test_impacts_are_normalized_bm25_weights(spark):
    texts = ["a b a b a c", "a b x y", "p q r s t u v"]
    items = create_local_df(spark, list(enumerate(texts)), "item_id long, text string")
    term_freqs = [Counter(pairwise(text.split())) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_length = 14 / 3
    expected = []
    for tf in term_freqs:
        weights = [
            math.log(1 + (3.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            * (n * 2.2 / (n + 1.2 * (0.25 + 0.75 * tf.total() / avg_length)))
            for term, n in tf.items()
        ]
        expected += [2**20 * weight / sum(weights) for weight in weights]
    postings = BenchmarkIndex.build(split_items(items)).postings
    assert [impact for (impact,) in collect_sorted_rows(postings, "impact")] == approx(
        sorted(expected), abs=1
    )


def test_detects_item_regardless_of_passage_boundaries(spark, index):
    texts = [
        f"{random_text(n, n)} «{QUESTION.upper()}»\n{ANSWER}. {random_text(9, 0)}"
        for n in range(200)
    ]
    texts.append(f"{random_text(80_000, 1)} «{QUESTION.upper()}»\n{ANSWER}")
    for text, [leak] in collect_sorted_rows(
        with_leaks(create_df(spark, enumerate(texts)), index), "text", "leaks"
    ):
        assert tuple(leak)[:4] == (1, 1.0, 1.0, 1.0)
        assert text[leak.start : leak.end] == f"{QUESTION.upper()}»\n{ANSWER}"


def test_flags_partial_and_edited_copies_but_not_short_or_scattered_overlap(
    spark, index
):
    words = f"{QUESTION} {ANSWER}".split()
    expected_by_text = {
        QUESTION: [(1, 1.0, 0.0)],
        ANSWER: [(1, 0.0, 1.0)],
        " ".join([*words[:9], "changed", *words[10:]]): [(1, 0.95, 1.0)],
        f"{ESSAY} {QUESTION}": [(1, 1.0, 0.0), (2, 1.0, None)],
        " ".join(words[:7]): [],
        " and ".join(" ".join(pair) for pair in pairwise(words)): [],
    }
    docs = create_df(spark, enumerate(expected_by_text))
    leak_rows = collect_sorted_rows(with_leaks(docs, index), "doc_id", "leaks")
    overlaps = [[(leak[0], *leak[2:4]) for leak in leaks] for _, leaks in leak_rows]
    assert overlaps == list(expected_by_text.values())
    sharded_index = build(spark, shard_words=500)
    assert (
        sharded_index.n_shards == 3
        and collect_sorted_rows(with_leaks(docs, sharded_index), "doc_id", "leaks")
        == leak_rows
    )


def test_job_flags_exactly_the_documents_containing_an_item(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(text) for _, text in sample(medium_dir, "benchmark")]
    texts = {row[0]: normalize(row[1]) for row in sample(medium_dir)}
    expected = sorted(
        (i, any(item in text for item in items)) for i, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            jobs.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_preserves_uncontaminated_edge_case_rows(spark, index):
    docs = with_colliding_columns(
        create_df(spark, [*EDGE_CASE_ROWS, (-7, QUESTION), (None, ESSAY)])
    )
    assert collect_sorted_rows(drop_contaminated(docs, index)) == collect_sorted_rows(
        with_colliding_columns(create_df(spark, EDGE_CASE_ROWS))
    )
    assert drop_contaminated(create_df(spark, []), index).collect() == []


def test_empty_benchmark_matches_nothing(spark, tmp_path):
    leaks = jobs.benchmark_leaks(spark, folder(tmp_path, documents=EDGE_CASE_ROWS))
    assert collect_sorted_rows(leaks, "contaminated", "item_id") == [
        (False, None)
    ] * len(EDGE_CASE_ROWS)


def test_split_items_uses_last_sentence_as_answer(spark):
    items = create_df(
        spark, [(1, "One. Two? Three. "), (2, "No end"), (3, None)], "benchmark"
    )
    expected = [(1, "One. Two? ", "Three. "), (2, "No end", ""), (3, "", "")]
    assert collect_sorted_rows(split_items(items)) == expected
