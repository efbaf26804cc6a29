"""Test licence detection rules, keyword prefilters and overlap resolution."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    folder,
    create_df,
    in_order,
    sample,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from wearline.llm import jobs
from wearline.llm.licenses import SIGNATURES, parse_signatures, scan_licenses

FAMILIES = dict(zip(jobs.LICENSE_FAMILIES, ("gpl", "apache", "cc-by", "mit")))
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "GNU General Public License as published by\nthe Free Software Foundation; either version 3": (
        "gpl-3.0"
    ),
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "See https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "MIT License or Apache License, Version 2.0. Tous droits réservés.": (
        "apache-2.0,mit,rights-reserved"
    ),
    "Er kam mit dem Zug; the apache helicopter has no license; submit license; cc bye": "",
}


def reference_base_counts(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for phrase, label in FAMILIES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    position_bounds = min(positions, default=None), max(positions, default=None)
    return len(words), len(matches), *position_bounds, ",".join(labels)


def test_report_counts_all_mentions_and_resolves_exact_license(
    spark, medium_dir, tmp_path
):
    texts = [*NOTICES, "cc by cc_by\x7fCC\nBY écc by mit license"]
    rows = [*sample(medium_dir), *EDGE_CASE_ROWS, *enumerate(texts, start=10_000)]
    report = jobs.license_report(spark, folder(tmp_path, documents=rows)).collect()
    assert in_order(row[:6] for row in report) == in_order(
        (r[0], *reference_base_counts(r[1])) for r in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    resolved_labels = {row.doc_id: row.resolved_labels for row in report}
    assert [resolved_labels[10_000 + i] for i in range(len(NOTICES))] == list(
        NOTICES.values()
    )


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
@pytest.mark.parametrize("tenth", range(10))
def test_every_rule_match_contains_a_prefilter_keyword(tenth, data):
    for rule in SIGNATURES[tenth::10]:
        match = data.draw(
            st.from_regex(rule.pattern.replace(r"\S+", "word"), fullmatch=True)
        )
        assert set(rule.keywords) & set(match.split()), rule


def test_overlaps_are_resolved_by_priority_and_containment(spark):
    high_priority = parse_signatures(
        "long b a b c\ninner b b c\nequal b a b c\ncrossing c c d", 0.9
    )
    low_priority = parse_signatures("wider d d e f\napart f f g", 0.5)
    docs = with_colliding_columns(create_df(spark, [(1, "é A-b c, d e f g")]))
    [(detections,)] = (
        scan_licenses(docs, [*high_priority, *low_priority])
        .select("detections")
        .collect()
    )
    assert {detection.label: detection.suppressed for detection in detections} == {
        "long": None,
        "inner": "contained",
        "equal": "contained",
        "crossing": None,
        "wider": "outranked",
        "apart": None,
    }
    assert tuple(detections[0])[3:7] == (1, 3, 2, 7)


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert collect_sorted_rows(jobs.license_report(spark, folder(tmp_path))) == []
