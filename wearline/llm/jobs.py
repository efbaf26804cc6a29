"""Job entry points for the corpus operators. Each is a function of (spark, data_dir).

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import quality, toxicity, url_filter
from wearline.llm.decontamination import BenchmarkIndex, split_items, with_leaks
from wearline.llm.inputs import documents, held_out, training_labels
from wearline.llm.licenses import scan_licenses
from wearline.llm.minhash import MinHash
from wearline.llm.mixing import MixingPlan, cycling_weights
from wearline.llm.near_duplicates import near_duplicate_groups
from wearline.llm.sharding import shard_documents
from wearline.llm.token_files import ids_checksum, read_token_files, write_token_files
from wearline.llm.url_filter import ALLOW, BLOCK
from wearline.runtime import new_scratch_path, materialize_as_parquet
from wearline.sources.tables import read_table

LICENSE_FAMILIES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)
SITE_VERDICTS = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def mix_sources(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute each document's copy count so that source word counts follow weights 1, 2, 3, 1, ..."""
    docs = documents(spark, data_dir)
    return MixingPlan.solve(docs, cycling_weights(docs), budget, max_copies).decisions()


def assign_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and clustering by metadata.

    ``law`` names the balanced metric. ``grown_shard`` is null because adding a shard rebuilds the
    k-d tree, so assignments aren't stable. Null text is checksummed as an empty string.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = documents(spark, data_dir).withColumn("text_crc32", checksum)
    return shard_documents(docs, n_shards=n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the highest detection confidence.

    The base columns count every mention of the four main families, including suppressed ones.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["pattern"].isin(*LICENSE_FAMILIES)
    )
    unsuppressed = F.filter(
        "detections", lambda detection: detection["suppressed"].isNull()
    )
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], unsuppressed["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)).alias("score"),
        format_labels(unsuppressed["label"]).alias("resolved_labels"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag rejections using per-language thresholds."""
    docs = documents(spark, data_dir)
    labels = training_labels(spark, data_dir)
    model = toxicity.train_toxicity(docs, labels)
    scored_docs = materialize_as_parquet(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    return toxicity.flag_toxic(
        scored_docs, toxicity.calibrate_thresholds(scored_docs, labels)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def encode_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to ORC and read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark)
    write_token_files(documents(spark, data_dir), path, end_id, tokenizer_path)
    checksum = ids_checksum(F.col("ids")).alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report each one's highest-scoring match."""
    index = BenchmarkIndex.build(split_items(read_table(spark, data_dir, "benchmark")))
    scores = F.col("leaks.score")
    best_match = F.get(
        "leaks", (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    )
    return with_leaks(documents(spark, data_dir), index).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *(best_match[field].alias(field) for field in ("item_id", "score")),
        *(
            best_match[field].alias(field)
            for field in ("question_overlap", "answer_overlap")
        ),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group near-duplicates by word-shingle Jaccard similarity and mark one per group to keep."""
    return near_duplicate_groups(
        documents(spark, data_dir), MinHash(shingle_words, percent)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL.

    A site ``rule`` matching the raw URL takes precedence. Otherwise, the canonical URL is matched
    against the site rules and low-value page patterns, and ``fallback_rule`` sets the verdict.
    """
    url = F.col("url")
    site_rules = url_filter.site_rules(SITE_VERDICTS)
    pages = read_table(spark, data_dir, "pages")
    fallback_verdicts = url_filter.apply_url_rules(
        pages, [*site_rules, *url_filter.LOW_VALUE_RULES]
    ).select(
        "page_id",
        url,
        F.col("rule").alias("fallback_rule"),
        F.col("verdict").alias("fallback"),
    )
    host, path = url_filter.split_url(url)
    return url_filter.apply_url_rules(
        fallback_verdicts, site_rules, url_filter.raw_url(url), None
    ).select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        "rule",
        F.coalesce("verdict", "fallback").alias("verdict"),
        F.when(F.isnull("rule"), F.col("fallback_rule")).alias("fallback_rule"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept or rejected using fixed and learned quality rules.

    ``rule`` reports the learned rule that matched, if any.
    """
    docs_with_stats = quality.with_statistics(documents(spark, data_dir))
    statistics = materialize_as_parquet(
        docs_with_stats.select("doc_id", *quality.STATISTICS)
    )
    rules = quality.learn_quality_rules(statistics, training_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = quality.apply_quality_rules(statistics, rules)
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")
