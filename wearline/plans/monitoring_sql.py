"""DuckDB SQL equivalents of the ``monitoring`` plans."""

from wearline.plans.shared_sql import (
    ERROR_METRICS,
    LAST_FIVE_WINDOW,
    LINEAR_MODEL_CTES,
    R_SQUARED,
    unpivot_sql,
    predictions_sql,
)

_SCORED = f"""{LINEAR_MODEL_CTES},
forecast AS (SELECT * FROM ({predictions_sql("observed")}) LEFT JOIN truth USING (unit_number)),
trajectories AS (
    SELECT row_id, unit_number, time_cycles, prediction,
           stddev_samp(prediction) OVER ({LAST_FIVE_WINDOW}) AS rolling_std,
           prediction - rolling_std AS band_low, prediction + rolling_std AS band_high,
           prediction <= 30 AS warning,
           max(time_cycles) OVER (PARTITION BY unit_number) AS last_cycle,
           last_cycle + true_rul AS failure_cycle
    FROM ({predictions_sql("in_service")}) LEFT JOIN truth USING (unit_number))"""

FLEET_WARNING_REPORT = f"""{_SCORED}
SELECT unit_number, last_cycle, prediction, prediction <= 30 AS warning, true_rul FROM forecast"""

SCORE_TRAJECTORIES = f"{_SCORED} SELECT * FROM trajectories"

MOST_URGENT_UNITS = f"""{_SCORED},
latest AS (
    SELECT *, prediction - coalesce(rolling_std, 0) AS cautious_rul
    FROM trajectories WHERE prediction IS NOT NULL QUALIFY
    row_number() OVER (PARTITION BY unit_number ORDER BY time_cycles DESC, row_id DESC) = 1)
SELECT (row_number() OVER (ORDER BY cautious_rul, unit_number))::INTEGER AS rank_no,
       unit_number, time_cycles, prediction, cautious_rul
FROM latest QUALIFY rank_no <= 20"""

WARNED_UNIT_DOSSIERS = f"""{_SCORED},
levels AS (
    SELECT channel, unit_number, life_left, avg(x) AS level FROM ({unpivot_sql("histories")})
    WHERE x IS NOT NULL GROUP BY ALL),
curves AS (
    SELECT channel, life_left AS estimated_rul, count(*) AS n, avg(level) AS fleet_mean,
           IF(stddev_samp(level) < 1e-9, 0, stddev_samp(level)) AS fleet_std
    FROM levels GROUP BY channel, life_left),
chosen AS (
    SELECT in_service.*,
           greatest(0, floor(prediction))::BIGINT + last_cycle - time_cycles AS estimated_rul
    FROM in_service JOIN forecast USING (unit_number) WHERE prediction <= 30)
SELECT row_id, channel AS sensor, unit_number, time_cycles, estimated_rul, x AS reading,
       coalesce(n, 0) AS fleet_units, fleet_mean, fleet_std
FROM ({unpivot_sql("chosen")}) JOIN live_sensors USING (channel)
     LEFT JOIN curves USING (channel, estimated_rul)"""

WARNING_EPISODES = f"""{_SCORED},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY unit_number ORDER BY time_cycles, row_id) AS place,
           row_number() OVER (PARTITION BY unit_number, warning ORDER BY time_cycles, row_id)
               AS place_among_alike,
           count(*) OVER (PARTITION BY unit_number) AS n_predicted
    FROM trajectories WHERE prediction IS NOT NULL)
SELECT unit_number, row_number() OVER (PARTITION BY unit_number ORDER BY min(place)) AS episode_no,
       min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle, count(*) AS n_rows,
       min(prediction) AS min_prediction, bool_or(place = n_predicted) AS is_open
FROM numbered WHERE warning GROUP BY unit_number, place - place_among_alike"""

WARNING_LEAD_TIMES = f"""{LINEAR_MODEL_CTES},
replayed AS (
    SELECT *, min(time_cycles) FILTER (prediction <= 30) OVER (PARTITION BY unit_number) AS onset
    FROM ({predictions_sql("histories")}))
SELECT unit_number, max(time_cycles) AS lifespan, onset AS first_warning_cycle,
       max(time_cycles) - onset AS lead_cycles, count(*) FILTER (prediction <= 30) AS n_warnings,
       count(*) FILTER (prediction > 30 AND time_cycles > onset) AS n_retractions
FROM replayed GROUP BY unit_number, onset"""

WARNING_THRESHOLD_SWEEP = f"""{_SCORED},
outcomes AS (
    SELECT *, true_rul <= 30 AS due, prediction <= warning_level AS warned
    FROM (SELECT *, unnest(range(10, 61, 5)) AS warning_level FROM forecast))
SELECT warning_level::INTEGER AS warning_level, count(*) FILTER (due AND warned) AS n_caught,
       count(*) FILTER (due AND NOT warned) AS n_missed,
       count(*) FILTER (warned AND NOT due) AS n_false,
       count(*) FILTER (NOT due AND NOT warned) AS n_quiet,
       n_caught / nullif(n_caught + n_false, 0) AS precision_share,
       n_caught / nullif(n_caught + n_missed, 0) AS recall_share
FROM range(10, 61, 5) levels(warning_level) LEFT JOIN outcomes USING (warning_level) GROUP BY 1"""

ERROR_BY_HORIZON = f"""{_SCORED},
backtest AS (
    SELECT *, failure_cycle - time_cycles AS actual, prediction - actual AS miss FROM trajectories)
SELECT 10 * floor(actual / 10)::BIGINT AS horizon, count(*) AS n_rows,
       count(DISTINCT unit_number) AS n_units, avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse,
       count(*) FILTER (abs(miss) <= rolling_std) AS n_in_band
FROM backtest WHERE miss IS NOT NULL GROUP BY 1"""

WARNING_CAUSES = f"""{_SCORED},
slopes AS (
    SELECT channel, weights[row_number() OVER (ORDER BY no)] AS weight
    FROM (SELECT *, 0 AS model FROM features) JOIN fit USING (model)),
at_the_cap AS (
    SELECT * EXCLUDE (x) FROM ({predictions_sql("histories")}) WHERE rul = 120 AND prediction IS NOT NULL),
healthy AS (SELECT channel, avg(x) AS level FROM ({unpivot_sql("at_the_cap")}) GROUP BY ALL),
warned AS (SELECT * EXCLUDE (x) FROM forecast WHERE prediction <= 30)
SELECT unit_number, prediction, channel AS feature, weight * (level - x) AS cycles_lost,
       (row_number() OVER (PARTITION BY unit_number ORDER BY cycles_lost DESC, channel))::INTEGER
           AS rank_no
FROM ({unpivot_sql("warned")}) JOIN slopes USING (channel) LEFT JOIN healthy USING (channel)"""

GAIN_OVER_AGE_BASELINE = f"""{_SCORED},
shared AS (
    SELECT unit_number, true_rul, prediction AS sensors, avg(lifespan - last_cycle) AS age
    FROM forecast JOIN (SELECT lifespan FROM lifespans) ON lifespan >= last_cycle
    WHERE prediction - true_rul IS NOT NULL GROUP BY ALL),
stacked AS (
    SELECT unnest(['sensors', 'age']) AS forecast, unnest([sensors, age]) AS prediction, true_rul
    FROM shared)
SELECT forecast, count(*) AS n_units, {ERROR_METRICS}, {R_SQUARED},
       count(*) FILTER (prediction > true_rul) AS n_late,
       avg(exp(greatest((prediction - true_rul) / 10, (true_rul - prediction) / 13)) - 1)
           AS mean_penalty
FROM stacked GROUP BY 1"""
