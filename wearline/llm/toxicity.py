"""Score document toxicity with a CNN and filter documents by per-language thresholds.

The model is trained on a bounded sample and then scores each full text within its partition. The
score depends only on the text. The threshold depends on ``lang`` and is calibrated on all labelled
documents. Only the sampled texts are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.statistics import hash_uniform
from wearline.llm.frames import with_lookup_value, bounded_sample, unique_column_name
from wearline.llm.tasks import map_texts, readable, broadcast_by_value
from wearline.llm.text_cnn import CnnSettings, TextCnn
from wearline.runtime import materialize_as_parquet

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the model on documents that have ``labels`` (doc_id, toxic).

    Full texts are sampled by a hash of their id, up to ``max_examples`` texts and ``max_bytes``.
    Null labels and ids are ignored, an id with conflicting labels counts as toxic, and duplicate
    ids yield one example. If either class is missing, every text gets the same score, which is
    below 0.5 unless all examples are toxic.
    """
    sample_key = hash_uniform("doc_id", F.lit(settings.seed))
    matched_labels = materialize_as_parquet(
        _aggregate_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(matched_labels, sample_key, max_examples)
    )
    examples = materialize_as_parquet(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy(sample_key.alias("draw"), "toxic")
        .agg(readable(F.max("text")).alias("text"))
        .withColumn("bytes", F.octet_length("text"))
        .filter(F.col("bytes") <= max_bytes)
    )
    sizes = examples.select("draw", "bytes").toArrow().sort_by("draw")
    keys_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    cutoff = float(keys_in_budget.max(initial=-1))
    sample = examples.filter(F.col("draw") <= cutoff).orderBy("draw").toArrow()
    return TextCnn.train(sample["text"], sample["toxic"].to_numpy(), settings)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``. Null text is scored as empty."""
    return docs.withColumn("score", _score(docs, model))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    false_negative_cost: float = 1.0,
    min_examples: int = 5,
) -> DataFrame:
    """Return (lang, threshold), minimising misclassification cost on each language's labelled rows.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to 0.5. Keeping a toxic
    document costs ``false_negative_cost`` times as much as rejecting a clean one. Null is treated
    as its own language. Languages with fewer than ``min_examples`` of either class are omitted, so
    they fall back to the default threshold.
    """
    toxic = F.col("toxic")
    score_bin = F.col("step")
    cutoff = F.col("cut")
    counts = (
        scored.select(
            "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
        )
        .join(_aggregate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count_if(toxic).alias("n_toxic"), F.count_if(~toxic).alias("n_clean"))
    )
    cost = F.when(score_bin < cutoff, false_negative_cost * F.col("n_toxic")).otherwise(
        F.col("n_clean")
    )
    sort_key = F.struct(
        "cost", F.abs(cutoff - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), cutoff
    )
    return materialize_as_parquet(
        counts.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(cost).alias("cost"),
            F.least(F.sum("n_toxic"), F.sum("n_clean")).alias("rarer"),
        )
        .filter(F.col("rarer") >= min_examples)
        .groupBy("lang")
        .agg((F.min_by(cutoff, sort_key) / _THRESHOLD_STEPS).alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` and a ``rejected`` flag for scores at or above it."""
    joined = _with_threshold(scored, thresholds, "threshold")
    return joined.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, model: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Return the rows ``flag_toxic`` would not reject, unchanged. Rows are scored independently."""
    threshold_col = unique_column_name(docs, "_threshold")
    joined = _with_threshold(docs, thresholds, threshold_col)
    return joined.filter(_score(docs, model) < F.col(threshold_col)).drop(threshold_col)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()


def _score(docs: DataFrame, model: TextCnn) -> Column:
    broadcast = broadcast_by_value(docs.sparkSession, model)
    return map_texts(
        F.col("text"), lambda texts: pa.array(broadcast.value.scores(texts)), "double"
    )


def _with_threshold(df: DataFrame, thresholds: DataFrame, output_col: str) -> DataFrame:
    lookup = thresholds.select(
        F.col("lang").alias("key"), F.col("threshold").alias("value")
    )
    joined = with_lookup_value(df, F.col("lang"), lookup, output_col)
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.lit(DEFAULT_THRESHOLD))
    )
