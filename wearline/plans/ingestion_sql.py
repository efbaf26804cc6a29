"""DuckDB SQL equivalents of the ``ingestion`` jobs."""

from wearline.plans.shared_sql import (
    DELIVERY_CTES,
    NULL_CHANNEL_COUNT,
    unpivot_sql,
    format_columns,
)

INGEST_TELEMETRY_FILES = f"{DELIVERY_CTES} SELECT * FROM accepted"

INGEST_TRUTH_FILES = f"{DELIVERY_CTES} SELECT * FROM keyed_truth"

FLEET_TABLES_FROM_FILES = f"""{DELIVERY_CTES},
sources AS (
    SELECT split_name, dataset, unit_number FROM accepted
    UNION SELECT 'test', dataset, unit_number FROM keyed_truth),
numbered AS (
    SELECT *, IF(count(DISTINCT dataset) OVER () = 1, unit_number,
                 row_number() OVER (PARTITION BY split_name ORDER BY dataset, unit_number)) AS no
    FROM sources),
files AS (
    SELECT split_name, dataset, min(line_no) AS first_line, max(line_no) - first_line + 1 AS n,
           sum(n) OVER (PARTITION BY split_name ORDER BY dataset) - n AS n_before
    FROM accepted GROUP BY split_name, dataset)
SELECT split_name, dataset, line_no, unit_number AS source_unit,
       (n_before + line_no - first_line + 1)::BIGINT AS row_id, no AS unit_number, time_cycles,
       {format_columns("{0}")}, IF(split_name = 'test', rul, NULL) AS true_rul
FROM accepted JOIN numbered USING (split_name, dataset, unit_number)
     JOIN files USING (split_name, dataset) LEFT JOIN keyed_truth USING (dataset, unit_number)"""

REJECTED_TELEMETRY_LINES = f"""{DELIVERY_CTES}
SELECT split_name, dataset, line_no, reason, n_fields, line_text
FROM typed WHERE reason <> 'blank'"""

DELIVERY_INTAKE_REPORT = f"""{DELIVERY_CTES},
datasets AS (SELECT dataset FROM typed UNION SELECT dataset FROM rul_lines),
files AS (
    SELECT dataset, split_name, count(*) AS n_rows, sum({NULL_CHANNEL_COUNT})::BIGINT AS n_gaps,
           list_sort(list(DISTINCT unit_number)) AS units
    FROM accepted GROUP BY ALL),
rejections AS (SELECT dataset, count(*) AS n FROM typed WHERE reason <> 'blank' GROUP BY ALL),
truths AS (SELECT dataset, count(*) AS n, count(rul) AS n_read FROM keyed_truth GROUP BY ALL)
SELECT dataset, coalesce(a.n_rows, 0) AS train_rows, coalesce(len(a.units), 0) AS train_units,
       coalesce(a.n_gaps, 0) AS train_missing, coalesce(b.n_rows, 0) AS test_rows,
       coalesce(len(b.units), 0) AS test_units, coalesce(b.n_gaps, 0) AS test_missing,
       coalesce(rejections.n, 0) AS rejected_lines, coalesce(truths.n, 0) AS truth_rows,
       coalesce(b.units = range(1, truths.n + 1) AND n_read = truths.n, false) AS truth_aligned
FROM datasets
     LEFT JOIN (SELECT * FROM files WHERE split_name = 'train') a USING (dataset)
     LEFT JOIN (SELECT * FROM files WHERE split_name = 'test') b USING (dataset)
     LEFT JOIN rejections USING (dataset) LEFT JOIN truths USING (dataset)"""

DEAD_CHANNELS_BY_DATASET = f"""{DELIVERY_CTES},
channel_values AS ({unpivot_sql("accepted")} WHERE split_name = 'train'),
pooled AS (
    SELECT channel, count(DISTINCT x) <= 1 AS dead_when_pooled FROM channel_values GROUP BY ALL)
SELECT dataset, channel, count(x) AS n_values, min(x) AS lo, max(x) AS hi,
       count(DISTINCT x) <= 1 AS is_dead, dead_when_pooled
FROM channel_values JOIN pooled USING (channel) GROUP BY ALL"""
