"""Build the tables used for model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.operators import histories
from wearline.operators.labels import join_truth, cap_rul, label_rul, profile_and_label
from wearline.operators.profile import Ranges
from wearline.operators.readings import find_missing_key_rows
from wearline.operators.scaling import (
    apply_minmax,
    fit_minmax,
    select_features,
    with_all_channels,
)
from wearline.operators.updates import compute_labelled_changes, deduplicate_cycles
from wearline.operators.validation import check_truth_coverage
from wearline.runtime import run_concurrently, create_local_df, materialize_as_parquet
from wearline.schema import CHANNELS, READING_KEYS, RUL, TRUE_RUL, UNIT
from wearline.sources.store import Outputs
from wearline.sources.tables import (
    read_train_readings,
    read_train_updates,
    read_test_readings,
    read_test_truth,
)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-constant channels as features and compute their min-max ranges."""
    return _ranges_to_frame(spark, fit_minmax(read_train_readings(spark, data_dir)))


def prepare_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Build the training table of scaled features and capped remaining useful life (RUL) labels.

    Writes ``training_table`` and ``feature_ranges``. Constant channels are dropped from the
    stored table and returned as null.
    """
    profile, labelled_df = profile_and_label(read_train_readings(spark, data_dir))
    ranges = profile.feature_ranges
    scaled_df = apply_minmax(cap_rul(labelled_df.drop(*profile.dead), cap), ranges)
    stored_df, _ = Outputs(spark, output_dir).write_all(
        {"training_table": scaled_df, "feature_ranges": _ranges_to_frame(spark, ranges)}
    )
    return with_all_channels(stored_df, READING_KEYS.columns, [RUL])


def prepare_test_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build the evaluation table by joining each unit's latest scaled values to its true RUL.

    Writes ``test_table``, and ``unpaired_units`` for units missing ground truth or readings.
    Constant channels are returned as null. See ``scale_test_readings`` for ``prepared_dir``.
    """
    test_df = read_test_readings(spark, data_dir)
    truth_df = read_test_truth(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    ranges = _load_or_fit_ranges(spark, data_dir, prepared_dir)
    scaled_df = apply_minmax(histories.last_observation(test_df, list(ranges)), ranges)
    stored_df, unmatched_df = outputs.write_all(
        {
            "test_table": join_truth(scaled_df, truth_df),
            "unpaired_units": check_truth_coverage(test_df, truth_df),
        }
    )
    outputs.report(
        "unpaired_units", **dict(unmatched_df.groupBy("problem").count().collect())
    )
    return with_all_channels(stored_df, [UNIT, "last_cycle"], [TRUE_RUL])


def scale_test_readings(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Select features from all test readings and min-max scale them using the training ranges.

    Set ``prepared_dir`` to the output directory of ``prepare_training_table`` to reuse its ranges.
    """
    ranges = _load_or_fit_ranges(spark, data_dir, prepared_dir)
    scaled_df = apply_minmax(
        select_features(read_test_readings(spark, data_dir), ranges), ranges
    )
    return with_all_channels(scaled_df, READING_KEYS.columns)


def sliding_windows(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Build labelled sliding windows of training readings as input for sequence models."""
    profile, labelled_df = profile_and_label(read_train_readings(spark, data_dir))
    windows_df = histories.sliding_windows(cap_rul(labelled_df), profile.live, length)
    return windows_df.select(*READING_KEYS.columns, "first_cycle", "window_values", RUL)


def upsert_training_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = RUL_CAP,
    compact: bool = False,
) -> DataFrame:
    """Upsert a batch of updates into the stored training table and refresh the RUL labels.

    Creates ``training_readings`` from the training data if it doesn't exist. Rows missing a unit
    or cycle go to ``quarantine``, with a hash of the batch in ``delivery``. The upsert is
    idempotent and writes only changed rows. ``compact`` then rewrites the whole table, so that
    later reads are a plain scan.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("training_readings", key=READING_KEYS.unit_cycle)
    quarantine = outputs.table("quarantine", key=["origin", "delivery"])
    train_df = read_train_readings(spark, data_dir).withColumn(
        "origin", F.lit("stored")
    )
    updates_df = read_train_updates(spark, data_dir).withColumn(
        "origin", F.lit("update")
    )

    def get_quarantine_rows(df: DataFrame, batch_hash: int) -> DataFrame:
        return find_missing_key_rows(df).withColumn(
            "delivery", F.lit(batch_hash).cast("bigint")
        )

    def create_table_if_missing() -> None:
        if not table.exists():
            quarantine.replace(get_quarantine_rows(train_df, 0))
            df = deduplicate_cycles(cap_rul(label_rul(train_df), cap))
            table.replace(
                df.select(*READING_KEYS.unit_cycle, "origin", "row_id", *CHANNELS, RUL)
            )

    tasks = [
        lambda: materialize_as_parquet(deduplicate_cycles(updates_df)),
        lambda: updates_df.selectExpr("coalesce(bit_xor(xxhash64(*)), 0)").first()[0],
        create_table_if_missing,
    ]
    batch_df, batch_hash, _ = run_concurrently(spark, tasks)
    quarantine.merge(get_quarantine_rows(updates_df, batch_hash))
    table.merge(compute_labelled_changes(table.read(), batch_df, cap))
    if compact:
        table.replace(table.read())
    return table.read()


def _load_or_fit_ranges(
    spark: SparkSession, data_dir: str, prepared_dir: str | None
) -> Ranges:
    if prepared_dir is None:
        return fit_minmax(read_train_readings(spark, data_dir))
    range_rows = sorted(Outputs(spark, prepared_dir).read("feature_ranges").collect())
    return {row.feature: (row.lo, row.hi) for row in range_rows}


def _ranges_to_frame(spark: SparkSession, ranges: Ranges) -> DataFrame:
    rows = [(feature_no, c, *ranges[c]) for feature_no, c in enumerate(ranges, start=1)]
    return create_local_df(
        spark, rows, "feature_no int, feature string, lo double, hi double"
    )
