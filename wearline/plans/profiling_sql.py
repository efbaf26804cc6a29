"""DuckDB SQL equivalents of the ``profiling`` plans."""

from wearline.plans.shared_sql import FLEET_CTES, unpivot_sql
from wearline.schema import READING_COLUMNS

TABLE_SHAPES = f"""{FLEET_CTES},
dead AS (SELECT count(*)::INTEGER AS n FROM channels WHERE n_distinct <= 1)
SELECT 'train_readings' AS table_name, count(*) AS n_rows, 26 AS n_columns,
       26 - (SELECT n FROM dead) AS n_columns_kept FROM train_readings
UNION ALL SELECT 'test_readings', count(*), 26, 26 - (SELECT n FROM dead) FROM test_readings
UNION ALL SELECT 'test_truth', count(*), 2, 2 FROM test_truth"""

_COLUMNS = f"""
reading_columns AS (
    SELECT unnest({list(READING_COLUMNS)}) AS channel, unnest(range(26))::INTEGER AS column_no)"""

MISSING_COUNTS = f"""
WITH {_COLUMNS},
gaps AS (
    SELECT 'train_readings' AS table_name, channel,
           count(row_id) FILTER (isnan(x) IS NOT FALSE) AS n
    FROM reading_columns LEFT JOIN ({unpivot_sql("train_readings", READING_COLUMNS)}) USING (channel)
    GROUP BY ALL
    UNION ALL
    SELECT 'test_readings', channel, count(row_id) FILTER (isnan(x) IS NOT FALSE)
    FROM reading_columns LEFT JOIN ({unpivot_sql("test_readings", READING_COLUMNS)}) USING (channel)
    GROUP BY ALL)
SELECT table_name, channel AS column_name, n AS n_missing,
       (sum(n) OVER (PARTITION BY table_name))::BIGINT AS table_missing
FROM gaps"""

COLUMN_INFO = f"""
WITH {_COLUMNS}
SELECT column_no, channel AS column_name, IF(column_no < 2, 'bigint', 'double') AS type_name,
       count(*) FILTER (NOT isnan(x)) AS n_present
FROM reading_columns LEFT JOIN ({unpivot_sql("train_readings", READING_COLUMNS)}) USING (channel)
GROUP BY ALL"""

DESCRIBE_COLUMNS = f"""{FLEET_CTES}, {_COLUMNS}
SELECT channel AS column_name, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM reading_columns LEFT JOIN ({unpivot_sql("train", READING_COLUMNS)}) USING (channel) GROUP BY ALL"""

CONSTANT_COLUMNS = (
    f"{FLEET_CTES} SELECT channel, n_distinct, n_distinct <= 1 AS is_dead FROM channels"
)

FILTER_UNITS = "SELECT * FROM test_readings WHERE unit_number IN (24, 31)"

LAST_OBSERVATION = f"{FLEET_CTES} SELECT * FROM observed"
