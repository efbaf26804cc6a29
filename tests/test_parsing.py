"""Test parsing of telemetry and ground truth lines. All malformed input here is synthetic."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from wearline.operators.lines import parse_telemetry, parse_truth
from wearline.runtime import create_local_df
from wearline.schema import CYCLE, UNIT
from wearline.sources.tables import LINES_SCHEMA


def create_lines_df(spark, lines):
    return create_local_df(
        spark, [("d", i, line) for i, line in enumerate(lines)], LINES_SCHEMA
    )


def parse(spark, lines, *columns):
    parsed_df = parse_telemetry(create_lines_df(spark, lines), ["a", "b"])
    return [row[1:] for row in collect_sorted_rows(parsed_df, "line_no", *columns)]


def test_splits_fields_on_any_ascii_whitespace(spark):
    lines = ["1 1 0.5  ", " 1  2\t0.7 8\r", "1 3", "1\x0b4\x0c1 2"]
    assert parse(spark, lines, UNIT, CYCLE, "a", "b") == [
        (1, 1, 0.5, None),
        (1, 2, 0.7, 8.0),
        (1, 3, None, None),
        (1, 4, 1.0, 2.0),
    ]


def test_parses_only_finite_decimal_numbers(spark):
    valid_fields = {"1.3e+03": 1300.0, "+95.00": 95.0, "-.5": -0.5, "9.5E1": 95.0}
    invalid_fields = "NaN inf 1e999 41.2f 1d 0x1F 0x1p3 12,75 １２ 1e -".split()
    values = parse(
        spark, [f"1 1 {field}" for field in (*valid_fields, *invalid_fields)], "a"
    )
    assert [value for (value,) in values] == [
        *valid_fields.values(),
        *[None] * len(invalid_fields),
    ]


def test_rejected_line_reports_first_matching_reason(spark):
    cases = {
        "x 1 1 1 1": ("rejected", "surplus_fields"),
        "12.5 x": ("rejected", "bad_unit"),
        f"{2**63} 1": ("rejected", "bad_unit"),
        "1\N{NO-BREAK SPACE}2": ("rejected", "bad_unit"),
        "1": ("rejected", "bad_cycle"),
        "1 1e2": ("rejected", "bad_cycle"),
        f"{-(2**63)} +012.00 ERR": ("accepted", None),
        " \t\r": ("blank", None),
    }
    assert parse(spark, cases, "status", "reason") == list(cases.values())


def test_truth_unit_numbering_counts_malformed_lines_and_skips_blank_lines(spark):
    truth_df = parse_truth(
        create_lines_df(spark, ["7 ", "", "n/a", " \r", "087", "87.0", "1 2"])
    )
    assert collect_sorted_rows(truth_df, UNIT, "rul") == [
        (1, 7),
        (2, None),
        (3, 87),
        (4, 87),
        (5, None),
    ]


def reference_parse(line):
    fields = re.findall(r"\S+", line, re.ASCII)

    def parse_bigint(field):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", field)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    def parse_double(field):
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
        )
        return float(field) if is_number and math.isfinite(float(field)) else None

    padded = [*fields, "", "", "", ""]
    return (
        len(fields),
        *map(parse_bigint, padded[:2]),
        *map(parse_double, padded[2:4]),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_matches_reference_parser_on_random_text(spark, random):
    alphabet = "0011223399    ..+-eE\t\r\x0cfx\x01٣"
    lines = [
        "".join(random.choices(alphabet, k=random.randrange(24))) for _ in range(500)
    ]
    parsed = parse(spark, lines, "n_fields", UNIT, CYCLE, "a", "b")
    assert parsed == [reference_parse(line) for line in lines]
