"""DuckDB SQL equivalents of the ``preparation`` plans."""

from wearline.plans.shared_sql import (
    FLEET_CTES,
    HAS_KEYS,
    format_columns,
    nullify_non_finite_sql,
    select_channels_sql,
)

_SCALED = format_columns(
    "({0} - (SELECT lo FROM features WHERE channel = '{0}'))"
    " / (SELECT span FROM features WHERE channel = '{0}') AS {0}"
)

FEATURE_RANGES = f"""{FLEET_CTES}
SELECT (row_number() OVER (ORDER BY no))::INTEGER AS feature_no, channel AS feature, lo, hi
FROM features"""

PREPARE_TRAINING_TABLE = f"""{FLEET_CTES}
SELECT row_id, unit_number, time_cycles, {_SCALED}, rul FROM labelled"""

PREPARE_TEST_TABLE = f"""{FLEET_CTES}
SELECT unit_number, last_cycle, {_SCALED}, true_rul
FROM observed LEFT JOIN truth USING (unit_number)"""

SCALE_TEST_READINGS = (
    f"{FLEET_CTES} SELECT row_id, unit_number, time_cycles, {_SCALED} FROM test"
)

SLIDING_WINDOWS = f"""{FLEET_CTES}
SELECT row_id, unit_number, time_cycles, first(time_cycles) OVER recent AS first_cycle,
       list(x) OVER recent AS window_values, rul
FROM (SELECT *, {select_channels_sql()} AS x FROM histories)
WINDOW recent AS (PARTITION BY unit_number ORDER BY time_cycles, row_id ROWS 9 PRECEDING)
QUALIFY len(window_values) = 10"""

UPSERT_TRAINING_READINGS = f"""
WITH delivered AS (
    SELECT 'stored' AS origin, * FROM train_readings
    UNION ALL SELECT 'update', * FROM train_updates),
merged AS (
    {nullify_non_finite_sql("delivered")} WHERE {HAS_KEYS} QUALIFY row_number() OVER (
        PARTITION BY unit_number, time_cycles ORDER BY origin = 'update' DESC, row_id DESC) = 1)
SELECT unit_number, time_cycles, origin, row_id, {format_columns("{0}")},
       least(120, max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles) AS rul
FROM merged"""
