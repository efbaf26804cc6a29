"""Tests for the caching encoder against the tokenizers library, and the ORC token round trip."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    folder,
    create_df,
    in_order,
    random_text,
    sample,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows, count_scanned_rows
from wearline.llm import encoding, jobs
from wearline.llm.encoding import TextEncoder
from wearline.llm.token_files import OrcLayout, read_token_files, write_token_files
from wearline.runtime import settings

TEXT_FRAGMENTS = [
    *"aZ9é中😀.,!'<\x00 \n\t\r\x0b\x1c\x85  　",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=4,
)


def read_tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    config = read_tokenizer_json(request.param)
    return TextEncoder(config), Tokenizer.from_str(config)


@hypothesis.settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert encoder.encode(pa.array(texts), 2).to_pylist() == expected


def test_word_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_WORDS", 700)
    encoder, tokenizer = both
    for text in (random_text(600, seed) for seed in range(4)):
        assert encoder.encode(pa.array([text]), 2).to_pylist() == [
            reference_token_ids(tokenizer, text)
        ]


def test_documents_round_trip_through_orc_in_sorted_order(spark, small_dir, tmp_path):
    rows = in_order(row[:2] for row in [*sample(small_dir), *EDGE_CASE_ROWS])
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    token_ids = [reference_token_ids(tokenizer, text) for _, text in rows]
    expected = [
        (row[0], end - len(ids), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, end in zip(rows, token_ids, accumulate(map(len, token_ids)))
    ]
    data_dir = folder(tmp_path, documents=rows[::-1])
    path = tmp_path / "out"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            collect_sorted_rows(jobs.encode_documents(spark, data_dir, str(path)))
            == expected
        )
    files = sorted(path.glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == token_ids


def test_indexes_and_bloom_filters_prune_reads(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    path = str(tmp_path / "out")
    write_token_files(
        with_colliding_columns(docs), path, 2, layout=OrcLayout(stripe_bytes=2**16)
    )
    assert all(
        orc.ORCFile(file).nstripes > 1 for file in Path(path).glob("tokens/*.orc")
    )
    tokens = read_token_files(spark, path)
    assert count_scanned_rows(tokens.filter("doc_id = 20000"), "ids") <= 1000
    assert count_scanned_rows(tokens.filter("doc_id = 20001"), "ids") == 0


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    write_token_files(create_df(spark, []), path, 2)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(create_df(spark, []), path, 2)
