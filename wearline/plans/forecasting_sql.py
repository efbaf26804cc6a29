"""DuckDB SQL equivalents of the ``forecasting`` jobs that have exact results."""

from wearline.plans.shared_sql import (
    ERROR_METRICS,
    FLEET_CTES,
    HAS_KEYS,
    LINEAR_MODEL_CTES,
    PREDICT,
    R_SQUARED,
    unpivot_sql,
    format_columns,
    nullify_non_finite_sql,
    least_squares_sql,
    select_channels_sql,
    predictions_sql,
)

# ``fit`` is trained on unscaled features, so convert its coefficients for min-max scaled features.
_SCALED_TERMS = """,
slopes AS (
    SELECT channel, lo, span, weights[row_number() OVER (ORDER BY no)] AS weight
    FROM (SELECT *, 0 AS model FROM features) JOIN fit USING (model))
SELECT channel AS term, weight * span AS coefficient, (SELECT n_train FROM fit) AS n_train
FROM slopes
UNION ALL
SELECT 'intercept', intercept + (SELECT coalesce(sum(weight * lo), 0) FROM slopes), n_train
FROM fit"""

FIT_LINEAR = LINEAR_MODEL_CTES + _SCALED_TERMS

_BOTH_FLEETS = f"""
SELECT 0 AS model, {select_channels_sql()} AS x, rul AS y FROM histories
UNION ALL
SELECT 0, {select_channels_sql()},
       least(120, true_rul + max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles)
FROM in_service JOIN truth USING (unit_number) WHERE true_rul IS NOT NULL"""

REFIT_ON_BOTH_FLEETS = (
    f"{FLEET_CTES}, {least_squares_sql('fit', _BOTH_FLEETS)} {_SCALED_TERMS}"
)

EVALUATE_LINEAR = f"""{LINEAR_MODEL_CTES}
SELECT count(prediction - true_rul) AS n_units, count(*) - n_units AS n_skipped,
       {ERROR_METRICS}, {R_SQUARED}
FROM ({predictions_sql("observed")}) LEFT JOIN truth USING (unit_number)"""


def _trailing_means_sql(table: str) -> str:
    positions = "(SELECT list(no ORDER BY no) FROM features)"
    return f"""
    SELECT *, list_select([{format_columns("avg({0}) OVER short")}], {positions})
              || list_select([{format_columns("avg({0}) OVER long")}], {positions}) AS x
    FROM {table}
    WINDOW short AS (PARTITION BY unit_number ORDER BY time_cycles, row_id ROWS 4 PRECEDING),
           long AS (PARTITION BY unit_number ORDER BY time_cycles, row_id ROWS 29 PRECEDING)"""


WINDOW_LINEAR_FORECAST = f"""{FLEET_CTES},
{least_squares_sql("fit", f"SELECT 0 AS model, x, rul AS y FROM ({_trailing_means_sql('histories')})")},
last_rows AS (
    SELECT *, 0 AS model FROM ({_trailing_means_sql("in_service")}) QUALIFY
    row_number() OVER (PARTITION BY unit_number ORDER BY time_cycles DESC, row_id DESC) = 1)
SELECT unit_number, time_cycles AS last_cycle, {PREDICT} AS prediction, true_rul
FROM last_rows LEFT JOIN fit USING (model) LEFT JOIN truth USING (unit_number)"""

_VERSION_SAMPLES = f"""
SELECT model, {select_channels_sql("positions")} AS x,
       least(120, max(time_cycles) OVER (PARTITION BY model, unit_number) - time_cycles) AS y
FROM reduced JOIN versions USING (model)"""

REFRESH_MODEL_AFTER_UPDATES = f"""{FLEET_CTES},
delivered AS (
    SELECT unnest(['before', 'after']) AS model, false AS is_update, * FROM train_readings
    UNION ALL SELECT 'after', true, * FROM train_updates),
reduced AS (
    {nullify_non_finite_sql("delivered")} WHERE {HAS_KEYS} QUALIFY row_number() OVER (
        PARTITION BY model, unit_number, time_cycles ORDER BY is_update DESC, row_id DESC) = 1),
versions AS (
    SELECT model, list(no ORDER BY no) AS positions
    FROM (SELECT model, no FROM ({unpivot_sql("reduced")}) JOIN channel_names USING (channel)
          GROUP BY ALL HAVING count(DISTINCT x) > 1)
    GROUP BY ALL),
{least_squares_sql("fit", _VERSION_SAMPLES)},
inputs AS (
    SELECT model, unit_number, {select_channels_sql("positions")} AS x
    FROM (SELECT *, unnest(['before', 'after']) AS model FROM observed)
         JOIN versions USING (model)),
errors AS (
    SELECT model, n_train, count(prediction - true_rul) AS n_units, {ERROR_METRICS}
    FROM (SELECT *, {PREDICT} AS prediction FROM fit LEFT JOIN inputs USING (model))
         LEFT JOIN truth USING (unit_number)
    GROUP BY ALL)
SELECT model AS model_version, n_train, n_units, rmse,
       model = IF((SELECT rmse FROM errors WHERE model = 'after')
                  <= (SELECT rmse FROM errors WHERE model = 'before'), 'after', 'before') AS is_kept
FROM errors"""
