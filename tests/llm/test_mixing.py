"""Test source mixing by entropy balancing: targets, sampling rates, rounding and edge cases."""

import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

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
from wearline.llm.mixing import MixingPlan, cycling_weights
from wearline.runtime import create_local_df


def reference_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes
            if scale * weights[source] > max_copies * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(scale * weights[source], max_copies * sizes[source])
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows(medium_dir):
    return [*sample(medium_dir), *(row for row in EDGE_CASE_ROWS if row[0] != -5)]


@pytest.fixture(scope="module")
def mixed(spark, rows, tmp_path_factory):
    data_dir = folder(tmp_path_factory.mktemp("mix"), documents=rows)
    return jobs.mix_sources(spark, data_dir).collect()


def test_targets_are_redistributed_by_weight_and_met_within_tolerance(rows, mixed):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row[3]] += len(words_of(row[1]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    assert in_order((r.doc_id, r.size) for r in mixed) == in_order(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    for row in mixed:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            approx(targets[row.source]),
        )
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == approx(targets, rel=0.05)


def test_rates_follow_capped_exponential_tilt_and_meet_targets(mixed):
    for source in {row.source for row in mixed if row.target}:
        source_rows = [row for row in mixed if row.source == source]
        sizes, rates = np.array([(row.size, row.rate) for row in source_rows]).T
        assert sizes @ rates == approx(source_rows[0].target, rel=1e-5)
        uncapped = (sizes > 0) & (rates < 3 - 1e-9)
        if uncapped.any():
            tilt = np.log(rates[uncapped][0]) / sizes[uncapped][0]
            assert rates == approx(np.minimum(np.exp(tilt * sizes), 3))


@pytest.mark.usefixtures("as_if_large")
def test_resampling_preserves_row_values_and_is_independent_of_partitioning(
    spark, capsys
):
    skewed_rows = [
        (i, random_text(5 + i % 7, i), "en", "hot" if i % 3 else None)
        for i in range(90)
    ]
    docs = with_colliding_columns(create_df(spark, [*skewed_rows, *EDGE_CASE_ROWS]))
    weights = create_local_df(
        spark, [("hot", 1), (None, 1), ("gone", 5)], "source string, weight int"
    )
    plan = MixingPlan.solve(docs.repartition(5), weights, budget=0.01)
    expected_copies = Counter()
    for row in plan.decisions().collect():
        assert (row.target > 0) == (row.source in ("hot", None))
        expected_copies[row.doc_id] += row.copies
    mixed_df = plan.apply(docs)
    assert mixed_df.columns == docs.columns and set(
        collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(docs))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_empty_plan(spark):
    docs = create_df(spark, [])
    assert MixingPlan.solve(docs, cycling_weights(docs)).decisions().collect() == []
