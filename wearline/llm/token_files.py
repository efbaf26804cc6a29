"""Store token ids in ORC files, sorted by ascending ``doc_id``.

The output directory contains ``tokens`` (one row per document) and ``parts`` (one row per file,
written last). ORC stores the ids and their counts with integer run-length encoding. Stripes are
read in parallel, and a filter on ``doc_id`` prunes stripes and row groups using their index and
Bloom filter.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.encoding import TextEncoder
from wearline.llm.tasks import iter_text_chunks, readable, broadcast_by_value
from wearline.operators.skew import lookup_join

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BYTES = 6 * 2**20


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Stripes are the unit of parallel reads, and row groups of pruning."""

    stripe_bytes: int = 32 * 2**20
    row_group_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return these settings as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.row_group_rows, 10_000),
            "orc.create.index": True,
            "orc.row.index.stride": self.row_group_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id`` and write to the new directory ``path``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and defaults to byte_bpe_50k.json in
    $TOKENIZER_DIR. It is broadcast, so executors need no local copy. Texts are shuffled once,
    range-partitioned by document id into ``spark.sql.shuffle.partitions`` partitions, and tokenized
    in the tasks that write them.

    A null or empty text yields only the EOS token. Null document ids sort first, rows with
    duplicate ids are ordered deterministically, and other columns are ignored. Empty input produces
    empty files.
    """
    spark = docs.sparkSession
    tokenizer_file = Path(
        tokenizer_path or Path(os.environ[TOKENIZER_DIR_VARIABLE], DEFAULT_TOKENIZER)
    )
    encoder = broadcast_by_value(
        spark, TextEncoder(tokenizer_file.read_text(encoding="utf-8"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], _ENCODE_BYTES):
                ids = encoder.value.encode(texts, eos_id)
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                columns = [doc_ids[: len(texts)], offsets[:-1], np.diff(offsets), ids]
                yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
                doc_ids = doc_ids[len(texts) :]
                tokens_written = offsets[-1]

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        # Break ties by text hash so rows with the same id can spread across several files.
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", readable(F.col("text")).alias("text"))
        .mapInArrow(encode, "doc_id long, offset long, n_tokens long, ids array<int>")
        .withColumn("part", F.spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{path}/tokens")
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    (
        _read_token_table(spark, path)
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn("part_start", cumulative_tokens - F.col("n_tokens"))
        .write.orc(f"{path}/parts")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: doc_id, start (its global token offset), n_tokens and ids.

    Filters on ``doc_id`` are pushed down to the ORC reader, and unused columns are pruned.
    """
    part_starts = spark.read.orc(f"{path}/parts").select("part", "part_start")
    start = (F.col("part_start") + F.col("offset")).alias("start")
    joined = lookup_join(_read_token_table(spark, path), part_starts, ["part"])
    return joined.select("doc_id", start, "n_tokens", "ids")


def ids_checksum(ids: Column) -> Column:
    """Return the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(ids)


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    schema = "doc_id long, offset long, n_tokens long, ids array<int>, part int"
    return spark.read.schema(schema).orc(f"{path}/tokens")
