"""DuckDB SQL reference queries for the ``degradation`` jobs."""

from wearline.plans.shared_sql import (
    FLEET_CTES,
    LAST_FIVE_WINDOW,
    unpivot_sql,
    format_columns,
)
from wearline.schema import READING_COLUMNS, SENSORS


def _pearson(a: str, b: str) -> str:
    non_null = f"FILTER ({a} + {b} IS NOT NULL)"
    both_vary = f"min({a}) {non_null} < max({a}) {non_null} AND min({b}) {non_null} < max({b}) {non_null}"
    return f"IF({both_vary}, corr({a}, {b}), NULL)"


_PRUNED = f"""{FLEET_CTES},
kept AS (
    SELECT channel FROM features UNION ALL SELECT unnest(['unit_number', 'time_cycles', 'rul'])),
pruned AS (
    SELECT row_id, channel, x, rul
    FROM kept LEFT JOIN ({unpivot_sql("labelled", (*READING_COLUMNS, "rul"))}) USING (channel))"""

_SENSOR_VALUES = f"""{FLEET_CTES},
sensor_values AS (
    SELECT channel AS sensor, unit_number, time_cycles, life_left, x
    FROM ({unpivot_sql("histories")}) JOIN live_sensors USING (channel) WHERE x IS NOT NULL)"""

CORRELATION_MATRIX = f"""{_PRUNED}
SELECT a.channel AS column_a, b.channel AS column_b, count(a.x + b.x) AS n_pairs,
       {_pearson("a.x", "b.x")} AS correlation
FROM pruned a JOIN pruned b ON a.row_id IS NOT DISTINCT FROM b.row_id GROUP BY 1, 2"""

RANK_CORRELATIONS = f"""{_PRUNED}
SELECT (row_number() OVER (ORDER BY round(correlation, 12) DESC NULLS LAST, channel))::INTEGER
           AS rank_no,
       channel AS column_name, correlation
FROM (SELECT channel, {_pearson("x", "rul")} AS correlation FROM pruned GROUP BY channel)"""

SENSOR_TRACES = f"""{FLEET_CTES}
SELECT row_id, channel AS sensor, unit_number, time_cycles, x AS reading,
       n_distinct <= 1 AS is_dead
FROM ({unpivot_sql("histories", ("p2", "t50"))}) JOIN channels USING (channel)"""

DEGRADATION_PROFILE = f"""{FLEET_CTES}
SELECT row_id, 't50' AS sensor, unit_number, life_left AS rul, t50 AS reading,
       life_left <= 120 AS past_knee
FROM histories"""

ROLLING_SENSOR_STD = f"""{FLEET_CTES}
SELECT row_id, unit_number, time_cycles, {format_columns("stddev_samp({0}) OVER recent AS {0}", SENSORS)}
FROM histories WINDOW recent AS ({LAST_FIVE_WINDOW})"""

FLEET_WEAR_CURVES = f"""{_SENSOR_VALUES}
SELECT sensor, life_left AS rul, count(*) AS n_units, avg(level) AS mean_level,
       IF(stddev_samp(level) < 1e-9, 0, stddev_samp(level)) AS std_level
FROM (SELECT sensor, unit_number, life_left, avg(x) AS level FROM sensor_values GROUP BY ALL)
GROUP BY 1, 2"""

SENSOR_TREND_CONSISTENCY = f"""{_SENSOR_VALUES},
trends AS (
    SELECT sensor AS channel, {_pearson("x", "time_cycles")} AS trend
    FROM sensor_values GROUP BY sensor, unit_number)
SELECT channel AS sensor, count(trend) AS n_units,
       count(*) FILTER (round(trend, 9) >= 0.5) AS n_rising,
       count(*) FILTER (round(trend, 9) <= -0.5) AS n_falling,
       avg(trend) AS mean_trend, avg(abs(trend)) AS mean_abs_trend
FROM live_sensors LEFT JOIN trends USING (channel) GROUP BY ALL"""

KNEE_ESTIMATES = f"""{_SENSOR_VALUES},
fits AS (
    SELECT sensor AS channel, k, {_pearson("x", "least(k, life_left)")} ** 2 AS fit
    FROM (SELECT *, unnest(range(20, 201, 5))::INTEGER AS k FROM sensor_values) GROUP BY 1, 2)
SELECT channel AS sensor,
       first(k ORDER BY round(fit, 12) DESC, k) FILTER (fit IS NOT NULL) AS knee,
       max(fit) AS best_fit, max(fit) FILTER (k = 120) AS fit_at_120
FROM live_sensors LEFT JOIN fits USING (channel) GROUP BY ALL"""

RECENT_SENSOR_TRENDS = f"""{FLEET_CTES},
recent AS (
    SELECT * FROM in_service QUALIFY
    row_number() OVER (PARTITION BY unit_number ORDER BY time_cycles DESC, row_id DESC) <= 30)
SELECT unit_number, channel AS sensor, count(x) AS n_values, avg(x) AS mean_level,
       CASE WHEN count(DISTINCT time_cycles) FILTER (x IS NOT NULL) < 2 THEN NULL
            WHEN abs(regr_slope(x, time_cycles)) < 1e-10 THEN 0
            ELSE regr_slope(x, time_cycles) END AS slope
FROM ({unpivot_sql("recent")}) JOIN live_sensors USING (channel) GROUP BY 1, 2"""
