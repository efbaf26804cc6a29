"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}

# Names that operators use for temporary and output columns.
COLLIDING_COLUMN_NAMES = (
    "_fields _key _row _plan _copy _point _block _offset _threshold _found _leaks _whole key value"
    " row node plan Size score shard signature count n identity fingerprint rule"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = [
    "".join(random.Random(i).choices("aeioulmnrstü", k=2 + i % 9)) for i in range(3000)
]


def random_text(n_words: int, seed) -> str:
    """Generate ``n_words`` space-separated random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# (doc_id, text, lang, source): nulls, blanks, special characters, very long texts and duplicates.
EDGE_CASE_ROWS = (
    (-1, None, None, None),
    (-2, "", "en", ""),
    (-3, " \t\r\n\x0b\x0c", None, "a"),
    (None, "A row without an id", "de", None),
    (-4, "ÄÖ İß \x00 nul glued \x1c\x85 😀 中文", "fr", "é"),
    (-5, random_text(60_000, "long"), "en", "a"),
    (-6, "x" * 20_000, "en", "a"),
    (-7, "The same row twice", "en", "a"),
    (-7, "The same row twice", "en", "a"),
    (2**63 - 1, "The highest id", "en", "b"),
)


def table(table_name: str, rows) -> pa.Table:
    """Build the named Arrow input table from tuples, padding missing trailing fields with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, table_name: str = "documents"):
    return spark.createDataFrame(table(table_name, rows))


def folder(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def sample(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read all rows of a sample table as tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in COLLIDING_COLUMN_NAMES}
    )


def in_order(rows) -> list[tuple]:
    """Return rows as sorted tuples with nulls first, matching ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
