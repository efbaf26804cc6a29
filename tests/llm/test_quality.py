"""Test text statistics against a Python reference, and learned rules against held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    folder,
    create_df,
    in_order,
    random_text,
    sample,
    with_colliding_columns,
    words_of,
)
from tests.support import collect_sorted_rows
from wearline.llm import jobs
from wearline.llm.decision_list import DecisionList
from wearline.llm.quality import apply_quality_rules, with_statistics

EIGHT_WORDS = random_text(8, "eight")
REPETITIVE_TEXTS = [
    "a " * 8,
    "a " * 9,
    EIGHT_WORDS,
    f"{EIGHT_WORDS} {random_text(37, 1)} {EIGHT_WORDS}",
    f"{EIGHT_WORDS} {random_text(38, 1)} {EIGHT_WORDS}",
    "x\n\n \n \nx\nx\r\nx \n#*$%&|<>@\nx",
]


def reference_statistics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    dup_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 20 or 100 * len(dup_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


@pytest.fixture(scope="module")
def rows(medium_dir):
    return [
        *sample(medium_dir),
        *EDGE_CASE_ROWS,
        *enumerate(REPETITIVE_TEXTS, start=10_000),
    ]


@pytest.fixture(scope="module")
def judged(spark, rows, medium_dir, tmp_path_factory):
    labels = [*sample(medium_dir, "labels"), (None, 0), (-7, None), (-1, 0), (-1, 1)]
    data_dir = folder(tmp_path_factory.mktemp("quality"), documents=rows, labels=labels)
    return jobs.quality_verdicts(spark, data_dir).collect()


def test_statistics_match_reference(rows, judged):
    expected = in_order((row[0], *reference_statistics(row[1])) for row in rows)
    assert in_order(row[:7] for row in judged) == expected
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in judged)


def test_learned_rules_generalize_to_held_out_labels(medium_dir, judged):
    labels = sample(medium_dir, "labels")
    holdout_labels = {
        i: quality == 1
        for i, quality, _ in labels
        if zlib.crc32(str(i).encode()) % 5 == 0
    }
    correct = [
        (row.rule is None) == holdout_labels[row.doc_id]
        for row in judged
        if row.doc_id in holdout_labels
    ]
    assert len(correct) > 50 and np.mean(correct) > 0.95 > np.mean(
        list(holdout_labels.values())
    )


def test_learns_conjunctions_from_noisy_labels_and_applies_them_in_spark(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)) | (
        features["c"] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = DecisionList.learn(
        {name: x[:5000] for name, x in features.items()}, noisy_labels[:5000]
    )
    assert len(model.rules) <= 5 and DecisionList.from_json(model.to_json()) == model
    holdout_df = spark.createDataFrame(
        pa.table({**features, "truth": true_labels})[5000:]
    )
    matched_rule = model.fired({name: F.col(name) for name in features})
    assert holdout_df.filter(matched_rule.isNotNull() != F.col("truth")).count() < 20


@pytest.mark.parametrize("positive", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_feature(positive):
    assert (
        DecisionList.learn(
            {"x": np.ones(len(positive))}, np.array(positive, bool)
        ).rules
        == ()
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, tmp_path):
    docs = with_colliding_columns(create_df(spark, [(1, random_text(30, 1))]))
    result_df = apply_quality_rules(with_statistics(docs), DecisionList(()))
    assert collect_sorted_rows(result_df, "_fields", "rule", "kept") == [
        ("my _fields", None, True)
    ]
    assert collect_sorted_rows(jobs.quality_verdicts(spark, folder(tmp_path))) == []
