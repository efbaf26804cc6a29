"""DuckDB SQL equivalents of the ``tuning`` plans that have exact results and need no search."""

from wearline.plans.shared_sql import (
    ERROR_METRICS,
    FLEET_CTES,
    PREDICT,
    least_squares_sql,
    select_channels_sql,
)

_CAPS = "unnest(range(60, 181, 20))::INTEGER AS model"
_CAPPED_SAMPLES = f"""
SELECT model, x, least(model, life_left) AS y
FROM (SELECT {_CAPS}, {select_channels_sql()} AS x, life_left FROM histories)"""

# CTEs for each label cap: ``fit`` (the model), ``predicted`` (per unit) and ``errors`` (metrics).
FITS_BY_CAP = f"""{FLEET_CTES}, {least_squares_sql("fit", _CAPPED_SAMPLES)},
predicted AS (
    SELECT model, {PREDICT} AS prediction, true_rul
    FROM (SELECT {_CAPS}, {select_channels_sql()} AS x, unit_number FROM observed)
         JOIN fit USING (model) JOIN truth USING (unit_number)),
errors AS (
    SELECT model AS label_cap, count(prediction - true_rul) AS n_units, {ERROR_METRICS}
    FROM (SELECT {_CAPS}) LEFT JOIN predicted USING (model) GROUP BY ALL)"""

CAP_SWEEP = f"""{FITS_BY_CAP}
SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, label_cap) = 1 AS is_best FROM errors"""

_TRAINING_FOLDS = """
SELECT * FROM (SELECT unnest(range(5)) AS model, fold_no, x, true_rul AS y FROM examples)
WHERE model <> fold_no"""

CROSS_VALIDATE_BY_UNIT = f"""{FLEET_CTES},
examples AS (
    SELECT ((unit_number % 5 + 5) % 5)::INTEGER AS fold_no, unit_number, x, rul AS true_rul
    FROM (SELECT *, {select_channels_sql()} AS x FROM histories) WHERE list_count(x) = len(x)),
{least_squares_sql("fit", _TRAINING_FOLDS)}
SELECT fold_no, (SELECT count(*) FROM examples) - count(*) AS n_train,
       count(DISTINCT unit_number) AS n_units, count(*) AS n_rows, {ERROR_METRICS}
FROM (SELECT *, {PREDICT} AS prediction FROM examples LEFT JOIN fit ON model = fold_no)
GROUP BY fold_no"""


def _leave_one_feature_out_sql(table: str) -> str:
    """Build SQL repeating complete rows per ``model``: the omitted feature's index, 0 for none."""
    return f"""
    SELECT *, list_filter(whole, lambda value, i: i <> model) AS x
    FROM (SELECT *, unnest(range(len(whole) + 1)) AS model
          FROM (SELECT *, {select_channels_sql()} AS whole FROM {table}) WHERE list_count(whole) = len(whole))"""


FEATURE_ABLATION = f"""{FLEET_CTES},
{least_squares_sql("fit", f"SELECT model, x, rul AS y FROM ({_leave_one_feature_out_sql('histories')})")},
errors AS (
    SELECT model, {ERROR_METRICS}
    FROM (SELECT *, {PREDICT} AS prediction
          FROM ({_leave_one_feature_out_sql("observed")}) JOIN fit USING (model))
         JOIN truth USING (unit_number)
    GROUP BY ALL)
SELECT channel AS feature, rmse AS rmse_without,
       (SELECT rmse FROM errors WHERE model = 0) AS full_rmse,
       (row_number() OVER (ORDER BY rmse DESC NULLS LAST, no))::INTEGER AS rank_no
FROM (SELECT *, row_number() OVER (ORDER BY no) AS model FROM features)
     LEFT JOIN errors USING (model)"""
