"""DuckDB SQL equivalents of the ``studies`` results that can be reproduced exactly."""

from wearline.plans.shared_sql import (
    DELIVERY_CTES,
    ERROR_METRICS,
    LAST_FIVE_WINDOW,
    PREDICT,
    R_SQUARED,
    format_columns,
    latest_values_sql,
    least_squares_sql,
    select_channels_sql,
)
from wearline.plans.tuning_sql import FITS_BY_CAP

TUNED_WARNING_STUDY = f"""{FITS_BY_CAP},
best_cap AS (
    SELECT coalesce(first(label_cap ORDER BY rmse, label_cap), 120) AS model
    FROM errors WHERE n_units > 0),
mistakes AS (
    SELECT level, count_if((prediction <= level) <> (true_rul <= 30)) AS n
    FROM (SELECT *, unnest(range(10, 61, 5)) AS level FROM predicted JOIN best_cap USING (model))
    WHERE prediction - true_rul IS NOT NULL GROUP BY level),
best_level AS (SELECT coalesce(first(level ORDER BY n, level DESC), 30)::INTEGER FROM mistakes),
readings AS (SELECT *, (FROM best_cap) AS model, {select_channels_sql()} AS x FROM in_service)
SELECT row_id, unit_number, time_cycles, model AS label_cap, warning_level, prediction,
       prediction - stddev_samp(prediction) OVER ({LAST_FIVE_WINDOW}) AS band_low,
       prediction + stddev_samp(prediction) OVER ({LAST_FIVE_WINDOW}) AS band_high,
       prediction <= warning_level AS warning
FROM (SELECT *, {PREDICT} AS prediction, (FROM best_level) AS warning_level
      FROM readings LEFT JOIN fit USING (model))"""

_LABEL = "least(120, max(time_cycles) OVER (PARTITION BY dataset, unit_number) - time_cycles)"
_LIVE_POSITIONS = f"list_where(range(1, 25), [{format_columns('count(DISTINCT {0}) > 1')}]) AS positions"
_OBSERVED = f"""observed AS (
    SELECT dataset, unit_number, {latest_values_sql("time_cycles, line_no")}
    FROM accepted WHERE split_name = 'test' GROUP BY dataset, unit_number)"""

_SAMPLES = f"""
SELECT dataset AS model, {select_channels_sql("positions")} AS x, {_LABEL} AS y
FROM accepted JOIN datasets USING (dataset) WHERE split_name = 'train'"""

LINEAR_STUDY_PER_DATASET = f"""{DELIVERY_CTES},
datasets AS (
    SELECT dataset, {_LIVE_POSITIONS} FROM accepted WHERE split_name = 'train' GROUP BY dataset),
{least_squares_sql("fit", _SAMPLES)},
{_OBSERVED},
units AS (
    SELECT dataset, {select_channels_sql("positions")} AS x, rul AS true_rul
    FROM observed JOIN datasets USING (dataset) JOIN keyed_truth USING (dataset, unit_number)
    WHERE list_count(x) = len(x))
SELECT dataset, len(positions)::INTEGER AS n_features, coalesce(n_train, 0) AS n_train,
       count(true_rul) AS n_units, {ERROR_METRICS}, {R_SQUARED}
FROM (SELECT *, {PREDICT} AS prediction
      FROM datasets LEFT JOIN units USING (dataset) LEFT JOIN fit ON model = dataset)
GROUP BY 1, 2, 3"""

_POOLED = select_channels_sql("(SELECT positions FROM pooled)")
_POOLED_SAMPLES = f"""
SELECT 0 AS model, {_POOLED} AS x, {_LABEL} AS y FROM accepted WHERE split_name = 'train'"""

# Leaderboard metrics for the linear model trained on all datasets combined.
POOLED_LINEAR_ERRORS = f"""{DELIVERY_CTES},
pooled AS (SELECT {_LIVE_POSITIONS} FROM accepted WHERE split_name = 'train'),
{least_squares_sql("fit", _POOLED_SAMPLES)},
{_OBSERVED},
units AS (
    SELECT 0 AS model, {_POOLED} AS x, rul AS true_rul
    FROM observed JOIN keyed_truth USING (dataset, unit_number))
SELECT count(prediction - true_rul) AS n_units, {ERROR_METRICS}, {R_SQUARED}
FROM (SELECT *, {PREDICT} AS prediction FROM units JOIN fit USING (model))"""
