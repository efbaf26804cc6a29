"""Corpus pipeline: toxicity filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus table directory. All stages
except the last return rows of ``docs`` unmodified, including any extra columns. See each operator's
docstring for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from wearline.llm import toxicity
from wearline.llm.decontamination import BenchmarkIndex, drop_contaminated, split_items
from wearline.llm.inputs import documents, training_labels
from wearline.llm.minhash import MinHash
from wearline.llm.mixing import MixingPlan, cycling_weights
from wearline.llm.near_duplicates import drop_near_duplicates
from wearline.llm.sharding import shard_documents
from wearline.runtime import materialize_as_parquet
from wearline.sources.tables import read_table

SHARD_BYTES = 2**30
MIN_SHARDS = 24


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    corpus = documents(spark, sf_dir)
    labels = training_labels(spark, sf_dir)
    model = toxicity.train_toxicity(corpus, labels)
    thresholds = toxicity.calibrate_thresholds(
        toxicity.score_toxicity(corpus, model), labels
    )
    return toxicity.drop_toxic(docs, model, thresholds)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    items = split_items(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, BenchmarkIndex.build(items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to word-count weights 1, 2, 3, 1, ..., with up to 3 copies per document."""
    return MixingPlan.solve(docs, cycling_weights(docs)).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, shard and slot columns, targeting at least 24 shards of up to 1 GiB each."""
    return shard_documents(docs, target_bytes=SHARD_BYTES, n_shards=MIN_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs
