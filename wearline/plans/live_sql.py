"""DuckDB SQL batch queries that reproduce the final tables of the ``live`` streaming jobs."""

from wearline.plans.shared_sql import (
    DELIVERY_CTES,
    FLEET_CTES,
    HAS_KEYS,
    LINEAR_MODEL_CTES,
    NULL_CHANNEL_COUNT,
    unpivot_sql,
    format_columns,
    nullify_non_finite_sql,
    latest_values_sql,
    predictions_sql,
)

_MESSAGES = f"""
messages AS ({nullify_non_finite_sql("live_feed")} QUALIFY row_number() OVER (PARTITION BY message_id) = 1),
keyed AS (SELECT * FROM messages WHERE {HAS_KEYS}),
final_messages AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (
        PARTITION BY unit_number, time_cycles ORDER BY received_at DESC, message_id DESC) = 1)"""

_SPREAD = """stddev_samp(prediction)
    OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS 4 PRECEDING) AS rolling_std"""

MONITOR_STREAM = f"""{LINEAR_MODEL_CTES}, {_MESSAGES},
advancing AS (
    SELECT * FROM keyed QUALIFY coalesce(time_cycles > max(time_cycles) OVER (
        PARTITION BY unit_number ORDER BY received_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT unit_number, time_cycles, message_id, prediction, {_SPREAD},
       prediction - rolling_std AS band_low, prediction + rolling_std AS band_high,
       prediction <= 30 AS warning
FROM ({predictions_sql("advancing")})"""

STREAM_REVISED_TRAJECTORIES = f"""{LINEAR_MODEL_CTES}, {_MESSAGES}
SELECT unit_number, time_cycles, message_id, prediction, {_SPREAD}, prediction <= 30 AS warning
FROM ({predictions_sql("final_messages")})"""

STREAM_FLEET_STATUS = f"""{LINEAR_MODEL_CTES}, {_MESSAGES},
units AS (
    SELECT unit_number, count(*) AS n_messages, max(time_cycles) AS last_cycle,
           max(received_at) AS last_received_at,
           {latest_values_sql("time_cycles, received_at, message_id")}
    FROM keyed GROUP BY unit_number)
SELECT unit_number, n_messages, last_cycle, last_received_at, prediction,
       prediction <= 30 AS warning
FROM ({predictions_sql("units")})"""

STREAM_FIRST_WARNINGS = f"""{LINEAR_MODEL_CTES}, {_MESSAGES}
SELECT unit_number, message_id, received_at, time_cycles, prediction
FROM ({predictions_sql("keyed")}) WHERE prediction <= 30
QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY received_at, message_id) = 1"""

STREAM_DAILY_WARNINGS = f"""{LINEAR_MODEL_CTES}, {_MESSAGES}
SELECT measured_at::DATE AS measured_day, count(*) AS n_messages,
       count(DISTINCT unit_number) AS n_units,
       count(DISTINCT unit_number) FILTER (prediction <= 30) AS n_warned_units,
       min(prediction) AS min_prediction
FROM ({predictions_sql("keyed")}) WHERE received_at <= measured_at + INTERVAL 24 HOUR GROUP BY 1"""

STREAM_RANGE_DRIFT = f"""{FLEET_CTES}, {_MESSAGES}
SELECT received_at::DATE AS received_day, channel, count(x) AS n_values,
       count(*) - count(x) AS n_missing, count(*) FILTER (x < lo) AS n_below,
       count(*) FILTER (x > hi) AS n_above, min(x) AS min_value, max(x) AS max_value
FROM ({unpivot_sql("messages")}) JOIN channels USING (channel) GROUP BY 1, 2"""

STREAM_SILENT_UNITS = """
WITH instants AS (
    SELECT unit_number, received_at, max(time_cycles) AS top
    FROM live_feed WHERE unit_number IS NOT NULL GROUP BY ALL)
SELECT unit_number, received_at AS silent_from, lead(received_at) OVER in_order AS resumed_at,
       max(top) OVER in_order AS last_cycle
FROM instants WINDOW in_order AS (PARTITION BY unit_number ORDER BY received_at)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM live_feed))
        > silent_from + INTERVAL 24 HOUR"""

STREAM_UPSERT_READINGS = f"""{FLEET_CTES}, {_MESSAGES}
SELECT unit_number, time_cycles, NULL::BIGINT AS row_id, message_id, {format_columns("{0}")}
FROM final_messages
UNION ALL
SELECT unit_number, time_cycles, row_id, NULL, {format_columns("{0}")}
FROM in_service ANTI JOIN keyed USING (unit_number, time_cycles)
QUALIFY row_number() OVER (PARTITION BY unit_number, time_cycles ORDER BY row_id DESC) = 1"""

STREAM_INGEST_LINES = f"""{DELIVERY_CTES},
loaded AS (
    SELECT dataset, count(DISTINCT unit_number) AS n_units, sum({NULL_CHANNEL_COUNT})::BIGINT AS n_gaps
    FROM accepted WHERE split_name = 'test' GROUP BY ALL)
SELECT dataset, count(*) FILTER (reason = 'blank') AS n_blank,
       count(*) FILTER (reason <> 'blank') AS n_rejected,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       coalesce(any_value(n_units), 0) AS n_units, coalesce(any_value(n_gaps), 0) AS n_missing
FROM typed LEFT JOIN loaded USING (dataset) WHERE split_name = 'test' GROUP BY dataset"""
