"""Test near-duplicate grouping and connected components against brute-force implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    folder,
    create_df,
    in_order,
    random_text,
    sample,
    with_colliding_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from wearline.llm import jobs, jobs_sql, near_duplicates
from wearline.llm.components import connected_components
from wearline.llm.frames import BROADCAST_KEYS_SETTING
from wearline.llm.minhash import MinHash, Tile
from wearline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wearline.runtime import settings, create_local_df


def component_labels(n_nodes: int, edges) -> np.ndarray:
    labels = np.arange(n_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels


def brute_force_groups(rows, shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for row in rows:
        words = words_of(ascii_lower(row[1]))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append({hash(tuple(words[i : i + shingle_words])) for i in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    labels = component_labels(len(rows), edges)
    label_id_pairs = [
        (label, row[0]) for row, label in zip(rows, labels) if row[0] is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return in_order(
        (
            row[0],
            len(shingles),
            min_id_by_label.get(label),
            row[0] == min_id_by_label.get(label),
        )
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATES_SQL, medium_dir)
    assert_same_rows(jobs.near_duplicates(spark, medium_dir).toArrow(), expected)


def test_job_matches_brute_force(spark, medium_dir, tmp_path):
    # A Jaccard similarity of 4/5 is exactly at the threshold; 79/99 is just below it.
    texts = [
        numbered_words(0, 7),
        numbered_words(0, 8),
        numbered_words(100, 182),
        numbered_words(100, 202),
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        "a row without an id",
    ]
    rows = [*sample(medium_dir)[:600], *EDGE_CASE_ROWS, *enumerate(texts, start=5000)]
    groups = jobs.near_duplicates(spark, folder(tmp_path, documents=rows))
    assert collect_sorted_rows(groups) == brute_force_groups(rows, 4)


def test_splitting_large_clusters_and_chains_preserves_connectivity(spark):
    base = random_text(100, "base")
    boilerplate = random_text(60, "shared")
    texts = [apply_random_edits(base, i % 6, i) for i in range(240)] + [base] * 100
    texts += [f"{boilerplate} {random_text(i % 20, i)}" for i in range(120)]
    texts += [numbered_words(7 * i, 7 * i + 100) for i in range(40)]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    with settings(spark, {BROADCAST_KEYS_SETTING: 0}):
        groups = near_duplicate_groups(create_df(spark, rows), block_size=5000)
    assert collect_sorted_rows(groups) == brute_force_groups(rows, 5)


def test_cluster_with_unique_edits_needs_no_cross_block_comparisons(spark, monkeypatch):
    words = random_text(100, "base").split()
    rng = random.Random(3)
    edit_positions = [rng.sample(range(100), i % 5) for i in range(300)]
    rows = [
        (
            i,
            " ".join(
                f"own{i}" if pos in positions else word
                for pos, word in enumerate(words)
            ),
        )
        for i, positions in enumerate(edit_positions)
    ]
    across_blocks = near_duplicates._across_blocks
    tile_row_counts = []

    def spy_across_blocks(*args):
        tiles = across_blocks(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_across_blocks", spy_across_blocks)
    groups = collect_sorted_rows(
        near_duplicate_groups(create_df(spark, rows), block_size=5000)
    )
    assert (
        groups == brute_force_groups(rows, 5)
        and sum(is_canonical for *_, is_canonical in groups) > 50
    )
    assert tile_row_counts == [0]


def test_below_threshold_candidates_are_not_verified_individually(monkeypatch):
    # The synthetic copies share edits, so nearly all pairs are candidates but few are matches.
    texts = [
        apply_random_edits(numbered_words(0, 200), 2 + i % 6, i) for i in range(700)
    ]
    minhash = MinHash(4)
    similar = MinHash.similar
    calls = []
    monkeypatch.setattr(
        MinHash, "similar", lambda *args: calls.append(1) or similar(*args)
    )
    sketches = pa.Table.from_struct_array(
        minhash.sketch(pa.array(texts), with_set=True)
    )
    labels = Tile(sketches, minhash).connect()
    group_ids = [np.argmax(labels == label) for label in labels]
    assert group_ids == [
        group_id for _, _, group_id, _ in brute_force_groups(list(enumerate(texts)), 4)
    ]
    assert len(calls) < 10 and len(set(group_ids)) > 100


def test_unanchored_nodes_are_compared_when_anchor_has_no_match(spark):
    unanchored_rows = [(1, node, False, 10) for node in range(40)]
    members = create_local_df(
        spark, unanchored_rows, "group long, node long, anchored boolean, size long"
    )
    tiles = collect_sorted_rows(
        near_duplicates._across_blocks(members, 200), "node", "tile"
    )
    assert tiles and {node for node, tile in tiles if tile == 1} == set(range(40))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    base = random_text(200, 1)
    canonical_row = (3, apply_random_edits(base, 1, 1), "de", "kept")
    duplicates = [
        (9, base),
        (None, base),
        (5, base.upper().replace("Ü", "ü")),
        (9, apply_random_edits(base, 1, 2)),
    ]
    docs = with_colliding_columns(
        create_df(
            spark, [*duplicates, *EDGE_CASE_ROWS, canonical_row, (-8, ""), (-9, None)]
        )
    )
    expected = with_colliding_columns(
        create_df(spark, [*set(EDGE_CASE_ROWS), canonical_row, (-8, ""), (-9, None)])
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_signature_matches_follow_binomial_distribution():
    minhash = MinHash(shingle_words=1)
    starts = [200 * pair + shift for pair in range(2000) for shift in (0, 10)]
    texts = [numbered_words(start, start + 90) for start in starts]
    signatures = np.array(
        minhash.sketch(pa.array(texts)).field("signature").to_pylist()
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == approx(0.8 * minhash.coordinates, rel=0.005)
    assert matches.std() == approx(math.sqrt(0.16 * minhash.coordinates), rel=0.1)
    assert matches.min() > minhash.min_matches > minhash.coordinates / 2
    assert MinHash(percent=100).min_matches == minhash.coordinates
    with pytest.raises(ValueError):
        MinHash(coordinates=4)


def test_unrelated_texts_have_no_hash_collisions():
    texts = [numbered_words(300 * i, 300 * i + 300) for i in range(3000)]
    signatures = np.array(
        MinHash().sketch(pa.array(texts)).field("signature").to_pylist()
    )
    assert len(np.unique(signatures)) == signatures.size


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    node_ids = rng.sample(range(400), 400)
    edges = [(i, i + 1) for i in range(30)] + [(40, i) for i in range(40, 200)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    edges = [(node_ids[a], node_ids[b]) for a, b in edges]
    expected = [
        pair for pair in enumerate(component_labels(400, edges)) if pair[0] != pair[1]
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        )
        == expected
    )
