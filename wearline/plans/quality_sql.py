"""DuckDB SQL equivalents of the ``quality`` plans."""

from wearline.plans.shared_sql import (
    FLEET_CTES,
    HAS_KEYS,
    unpivot_sql,
    format_columns,
    latest_values_sql,
)

VALIDATE_UNIT_HISTORIES = """
WITH readings AS (
    SELECT 'train' AS split_name, * FROM train_readings
    UNION ALL SELECT 'test', * FROM test_readings),
loaded AS (
    SELECT *, max(time_cycles) OVER (PARTITION BY split_name, unit_number ORDER BY row_id) AS top
    FROM readings WHERE unit_number IS NOT NULL)
SELECT split_name, unit_number, count(*) AS n_rows, count(*) - count(time_cycles) AS n_no_cycle,
       min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle,
       count(time_cycles) - count(DISTINCT time_cycles) AS n_repeated,
       coalesce(last_cycle - first_cycle + 1 - count(DISTINCT time_cycles), 0) AS n_skipped,
       count(*) FILTER (time_cycles < top) AS n_late,
       coalesce(first_cycle = 1, false)
           AND n_no_cycle + n_repeated + n_skipped + n_late = 0 AS is_clean
FROM loaded GROUP BY split_name, unit_number"""

_FORWARD_FILL = "last({0} IGNORE NULLS) OVER so_far"

REPAIR_UNIT_HISTORIES = f"""{FLEET_CTES},
cycles AS (
    SELECT split_name, unit_number, time_cycles, count(*) AS n, {latest_values_sql()},
           lead(time_cycles) OVER (PARTITION BY split_name, unit_number ORDER BY time_cycles) AS up
    FROM (SELECT 'train' AS split_name, * FROM train UNION ALL SELECT 'test', * FROM test)
    WHERE {HAS_KEYS} GROUP BY split_name, unit_number, time_cycles),
closed AS (
    SELECT split_name, unit_number,
           unnest(range(time_cycles, IF(up - time_cycles <= 6, up, time_cycles + 1))) AS time_cycles
    FROM cycles)
SELECT split_name, unit_number, time_cycles, coalesce(n, 0) AS n_source_rows,
       {format_columns(f"({{0}} IS NULL AND {_FORWARD_FILL} IS NOT NULL)::INTEGER", separator=" + ")} AS n_carried,
       {format_columns(f"{_FORWARD_FILL} AS {{0}}")}
FROM closed LEFT JOIN cycles USING (split_name, unit_number, time_cycles)
WINDOW so_far AS (PARTITION BY split_name, unit_number ORDER BY time_cycles)"""

VALIDATE_TRUTH_COVERAGE = f"""{FLEET_CTES},
sizes AS (SELECT unit_number, count(*) AS n_rows FROM in_service GROUP BY ALL)
SELECT unit_number, 'no_truth' AS problem, n_rows FROM sizes ANTI JOIN truth USING (unit_number)
UNION ALL SELECT unit_number, 'null_truth', n_rows FROM sizes JOIN truth USING (unit_number)
          WHERE true_rul IS NULL
UNION ALL SELECT unit_number, 'no_readings', 0 FROM truth ANTI JOIN sizes USING (unit_number)"""

SENSOR_HEALTH_BY_UNIT = f"""{FLEET_CTES}
SELECT unit_number, channel AS sensor, count(*) AS n_rows, count(x) AS n_values,
       CASE WHEN n_values = 0 THEN 'silent' WHEN n_values = 1 THEN 'unknown'
            WHEN count(DISTINCT x) = 1 THEN 'stuck' ELSE 'active' END AS health
FROM ({unpivot_sql("test")}) JOIN live_sensors USING (channel)
WHERE unit_number IS NOT NULL GROUP BY unit_number, channel"""

FLEET_RANGE_DRIFT = f"""{FLEET_CTES}
SELECT channel, lo, hi, count(x) AS n_values, count(*) FILTER (x < lo) AS n_below,
       count(*) FILTER (x > hi) AS n_above,
       count(DISTINCT unit_number) FILTER (x < lo OR x > hi) AS n_units_outside,
       lo IS NOT DISTINCT FROM hi AND count(DISTINCT x) > 1 AS came_alive
FROM channels LEFT JOIN ({unpivot_sql("test")} WHERE unit_number IS NOT NULL) USING (channel)
GROUP BY channel, lo, hi"""


def _early_levels_sql(table: str) -> str:
    return f"""
    SELECT unit_number, channel AS sensor, count(x) AS n_values, avg(x) AS early_level,
           var_samp(x) AS noise
    FROM ({unpivot_sql(table)}) JOIN live_sensors USING (channel)
    WHERE time_cycles <= 30 AND x IS NOT NULL GROUP BY ALL"""


SENSOR_OFFSETS_BY_UNIT = f"""{FLEET_CTES},
usual AS (
    SELECT sensor, avg(early_level) AS mean, coalesce(avg(noise), 0) AS of_readings,
           greatest(var_samp(early_level) - of_readings * avg(1 / n_values), 0) AS of_units
    FROM ({_early_levels_sql("histories")}) GROUP BY sensor HAVING count(DISTINCT early_level) > 1)
SELECT unit_number, sensor, n_values, early_level,
       (early_level - mean) / sqrt(of_units + of_readings / n_values) AS z_score,
       abs(z_score) > 4 AS is_biased
FROM ({_early_levels_sql("in_service")}) LEFT JOIN usual USING (sensor)"""

OUTLYING_READINGS = f"""{FLEET_CTES}
SELECT row_id, unit_number, time_cycles, channel AS sensor, x AS reading,
       (x - avg(x) OVER stage) / nullif(stddev_samp(x) OVER stage, 0) AS z_score
FROM ({unpivot_sql("histories")}) JOIN live_sensors USING (channel)
WINDOW stage AS (PARTITION BY channel, rul // 10) QUALIFY abs(z_score) > 6"""
