"""Test the corpus pipeline end to end on injected cases and on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    folder,
    create_df,
    random_text,
    with_colliding_columns,
)
from wearline.runtime import materialize_as_parquet

CLEAN_DOCS = [(i, random_text(60, i), "en", f"source {i % 4}") for i in range(200)]
# The insult is a synthetic placeholder for toxic content.
TOXIC_DOCS = [
    (1000 + i, f"{random_text(30, -i)} snollygoster {random_text(9, i)}", "en", "x")
    for i in range(60)
]
BENCHMARK_ITEM = f"{random_text(20, 'question')}? {random_text(8, 'answer')}."
DUPLICATE_DOCS = [(2000, CLEAN_DOCS[0][1]), (2001, f"{CLEAN_DOCS[1][1]} and more")]
CONTAMINATED_DOCS = [
    (3000, f"{random_text(90, 'before')} {BENCHMARK_ITEM} {random_text(9, 'after')}")
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *EDGE_CASE_ROWS,
    ]
    labels = [
        (row[0], 1, int(row in TOXIC_DOCS))
        for row in CLEAN_DOCS[:150] + TOXIC_DOCS[:40]
    ]
    tables = {"documents": rows, "labels": labels, "benchmark": [(1, BENCHMARK_ITEM)]}
    data_dir = folder(tmp_path_factory.mktemp("corpus"), **tables)
    docs = with_colliding_columns(create_df(spark, rows))
    rows_by_stage = {"input": docs.collect()}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage_fn(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("before", "name", "planted"),
    [
        ("input", "toxicity", TOXIC_DOCS),
        ("toxicity", "near_duplicates", [*DUPLICATE_DOCS, (-7,)]),
        ("near_duplicates", "decontamination", CONTAMINATED_DOCS),
    ],
)
def test_each_filter_removes_exactly_its_injected_rows(results, before, name, planted):
    input_counts = Counter(results[before])
    output_counts = Counter(results[name])
    assert output_counts <= input_counts
    assert sorted(
        row.doc_id for row in (input_counts - output_counts).elements()
    ) == sorted(r[0] for r in planted)


def test_mixing_resamples_rows_and_sharding_assigns_unique_slots(results):
    copies = Counter(results["mixing"])
    assert set(copies) < set(results["decontamination"]) and max(copies.values()) == 3
    sharded_rows = results["sharding"]
    assert Counter(row[:5] for row in sharded_rows) == Counter(
        row[:5] for row in results["mixing"]
    )
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, folder(tmp_path))
    assert sharded_df.collect() == [] and sharded_df.columns[:5] == DOCUMENTS.names
