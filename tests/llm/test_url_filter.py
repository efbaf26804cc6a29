"""Tests for the glob automaton against regexes, and URL rules against plain string matching."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    folder,
    create_df,
    in_order,
    sample,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from wearline.llm import jobs
from wearline.llm.shift_and import GlobAutomaton, escape
from wearline.llm.url_filter import LOW_VALUE_RULES, canonical_url, apply_url_rules

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    r"\*": r"\*",
    "?": "[^/]",
    "[a-c]": "[a-c]",
    "[!a]": "[^a/]",
    "*b": "[^/]*b",
    "?**a": "[^/].*a",
}
GLOBS = st.lists(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=40
)

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org/en/1",
    "http://a.com?next=http://b.com/de/",
    "http://a.net/x.com/de/",
    "http://É.com/de/\n",
    "http://a.com/fr/" + "long/" * 5000,
]


@settings(deadline=None, max_examples=200)
@given(GLOBS, st.lists(st.text("abé/*", max_size=5), min_size=1, max_size=20))
def test_finds_first_matching_glob(globs, texts):
    patterns = ["".join(map(GLOB_TO_REGEX.get, glob)) for glob in globs]
    match_indices = [
        [i for i, p in enumerate(patterns) if re.fullmatch(p, text)] for text in texts
    ]
    expected = [min(indices, default=None) for indices in match_indices]
    automaton = GlobAutomaton(["".join(glob) for glob in globs])
    assert automaton.first_match(pa.array(texts)).to_pylist() == expected


def test_automaton_state_carries_across_machine_words():
    literals = [f"{'x' * i}[?*\\{i}" for i in range(200)]
    automaton = GlobAutomaton([f"*{escape(literal)}" for literal in literals])
    assert automaton.n_words > 300
    assert automaton.first_match(pa.array([*literals, "x"])).to_pylist() == [
        *range(200),
        None,
    ]


def reference_rule_match(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in jobs.SITE_VERDICTS
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_longest_matching_site_rule_takes_precedence(spark, large_dir, tmp_path):
    pages = [*sample(large_dir, "pages"), *((None, url) for url in EDGE_CASE_URLS * 2)]
    verdicts = jobs.url_verdicts(spark, folder(tmp_path, pages=pages)).collect()
    assert in_order(row[:4] for row in verdicts) == in_order(
        (i, *reference_rule_match(u)) for i, u in pages
    )
    for row in verdicts:
        low_value = re.search(r"\b(spam|adult|casino|pills|bets)\b|^ads-", row.host)
        assert row.verdict == jobs.SITE_VERDICTS.get(
            row.rule, "block" if low_value else "allow"
        )


def test_urls_are_canonicalised_before_rule_matching(spark):
    cases = {
        "http://me:pw@Casino.Example.com.:8080": (
            "casino.example.com/",
            "gambling_host",
        ),
        "http://example.com//./%4Cogin?next=1": ("example.com/login", "account_page"),
        "http://example.com/../a/b/%2E./../cart": ("example.com/cart", "account_page"),
        "http://example.com/cart/..": ("example.com/", None),
        "http://192.0.2.17/a+b%zz": ("192.0.2.17/a+b%zz", "numeric_host"),
        "http://example.com/files/Setup.EXE": (
            "example.com/files/setup.exe",
            "binary_file",
        ),
        "http://antispam.example.com/login-help": (
            "antispam.example.com/login-help",
            None,
        ),
    }
    pages = with_colliding_columns(create_df(spark, enumerate(cases), "pages"))
    verdicts = apply_url_rules(pages, LOW_VALUE_RULES).withColumn(
        "canonical", canonical_url(F.col("url"))
    )
    assert {row.url: (row.canonical, row.rule) for row in verdicts.collect()} == cases


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert collect_sorted_rows(jobs.url_verdicts(spark, folder(tmp_path))) == []
