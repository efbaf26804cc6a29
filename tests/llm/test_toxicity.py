"""Tests for the toxicity CNN: gradients, word order, held-out accuracy and thresholds."""

import random
import zlib

import numpy as np
import pyarrow as pa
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
from wearline.llm import jobs, text_cnn, toxicity
from wearline.llm.text_cnn import CnnSettings, TextCnn, word_keys
from wearline.runtime import create_local_df

SMALL_CNN_SETTINGS = CnnSettings(table_bits=16, steps=200)
# Placeholder for a real insult.
TOXIC_WORD = "Snollygoster"


@pytest.fixture(scope="module")
def network():
    labels = np.arange(400) % 4 == 0
    texts = [
        f"{random_text(20, i)} {TOXIC_WORD * int(labels[i])} {random_text(9, -i)}"
        for i in range(400)
    ]
    return TextCnn.train(pa.array(texts), labels, SMALL_CNN_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(256, 3), (4, 2, 3), 4, (4, 2), 1]
    network = TextCnn(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = pa.array([random_text(7, 1), "", random_text(1, 2)])
    labels = np.array([True, False, False])

    def compute_loss() -> float:
        scores = network.scores(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    layer_grads, row_indices, row_grads = network.gradients(*word_keys(texts), labels)
    embedding_grad = np.zeros_like(network.table)
    np.add.at(embedding_grad, row_indices, row_grads)
    for weights, gradient in zip(
        vars(network).values(), [embedding_grad, *layer_grads], strict=True
    ):
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, weights.shape)
        weights += step
        assert compute_loss() - loss_before == approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


def test_multi_word_filters_learn_word_order():
    rng = random.Random(1)
    labels = np.arange(1200) % 2 == 0
    fillers = random_text(30, 0).split()
    phrases = np.where(labels, "go away", "away go")
    texts = [
        " ".join([*rng.sample(fillers, 4), phrase, *rng.sample(fillers, 3)])
        for phrase in phrases
    ]
    network = TextCnn.train(
        pa.array(texts[:1000]), labels[:1000], CnnSettings(table_bits=16)
    )
    assert (
        np.mean((network.scores(pa.array(texts[1000:])) >= 0.5) == labels[1000:]) > 0.95
    )


def test_distinguishes_single_from_repeated_toxic_words():
    rng = random.Random(2)
    labels = np.arange(1000) % 2 == 0
    fillers = random_text(200, 0).split()

    def make_text(n_insults: int) -> str:
        segments = [" ".join(rng.sample(fillers, 5)) for _ in range(5)]
        toxic_indices = rng.sample(range(5), n_insults)
        return " ".join(
            f"{segment} {TOXIC_WORD * (i in toxic_indices)}"
            for i, segment in enumerate(segments)
        )

    texts = pa.array([make_text(3 if toxic else rng.randrange(2)) for toxic in labels])
    network = TextCnn.train(texts[:800], labels[:800], SMALL_CNN_SETTINGS)
    assert np.mean((network.scores(texts[800:]) >= 0.5) == labels[800:]) > 0.98


def test_scores_cover_full_text_and_are_independent_of_batch(network):
    texts = pa.array(
        [
            f"{random_text(50_000, 1)} {TOXIC_WORD.upper()}!",
            "",
            random_text(30, 2),
            TOXIC_WORD,
        ]
    )
    scores = network.scores(texts)
    assert (scores >= 0.5).tolist() == [True, False, False, True]
    assert scores == approx([network.scores(texts[i : i + 1])[0] for i in range(4)])
    assert (
        TextCnn.from_bytes(network.to_bytes()).scores(texts).tolist() == scores.tolist()
    )


def test_scores_are_independent_of_chunk_boundaries(network, monkeypatch):
    texts = pa.array([random_text(n, n) for n in range(30)])
    expected = network.scores(texts)
    monkeypatch.setattr(text_cnn, "_SLAB", 7)
    assert network.scores(texts) == approx(expected)


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = {doc_id: toxic for doc_id, _, toxic in sample(large_dir, "labels")}
    corrupted_labels = [
        (i, None, 1 - toxic if is_held_out(i) else toxic)
        for i, toxic in true_labels.items()
    ]
    rows = [*sample(large_dir), *EDGE_CASE_ROWS]
    data_dir = folder(
        tmp_path,
        documents=rows,
        labels=[*corrupted_labels, (None, 1, 1), (-7, 1, None)],
    )
    scored = jobs.toxicity_scores(spark, data_dir).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.held_out == (row.doc_id is None or is_held_out(row.doc_id))
    held_out = [
        (true_labels[r.doc_id], r.rejected)
        for r in scored
        if r.held_out and r.doc_id in true_labels
    ]
    is_toxic, rejected = np.array(held_out, bool).T
    assert rejected[is_toxic].mean() > 0.85 and rejected[~is_toxic].mean() < 0.01


def test_calibrated_thresholds_minimise_errors_per_language(spark):
    cases = {"low": (0.104, 0.305), "clear": (0.1, 0.9), None: (0.705, 0.9)}
    examples = [
        (lang, scores[toxic], toxic)
        for lang, scores in cases.items()
        for toxic in (0, 1)
    ] * 5
    examples += [("rare", 0.1, 1), ("rare", 0.05, 0)]
    rows = [(i, *example) for i, example in enumerate(examples)]
    scored = create_local_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, scored))
    thresholds = dict(flagged.select("lang", "threshold").collect())
    assert thresholds == {"low": 0.3, "clear": 0.5, None: 0.71, "rare": 0.5}


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, network):
    docs = with_colliding_columns(
        create_df(
            spark, [*EDGE_CASE_ROWS, (-7, f"You {TOXIC_WORD}"), (None, TOXIC_WORD)]
        )
    )
    thresholds = create_local_df(spark, [("en", 0.6)], "lang string, threshold double")
    filtered = toxicity.drop_toxic(docs, network, thresholds)
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        with_colliding_columns(create_df(spark, EDGE_CASE_ROWS))
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(TextCnn, "train", lambda texts, *_: texts.to_pylist())
    docs = create_df(spark, [(i % 50, "ten bytes.") for i in range(100)])
    labels = create_df(spark, [(i, None, i % 2) for i in range(500)], "labels")
    assert len(toxicity.train_toxicity(docs, labels, max_examples=20)) == 20
    assert toxicity.train_toxicity(docs, labels, max_bytes=35) == ["ten bytes."] * 3


def test_rejects_no_documents_when_labels_are_empty(spark, tmp_path):
    scored = jobs.toxicity_scores(spark, folder(tmp_path, documents=EDGE_CASE_ROWS))
    assert collect_sorted_rows(scored, "predicted", "rejected") == [(0, False)] * len(
        EDGE_CASE_ROWS
    )
