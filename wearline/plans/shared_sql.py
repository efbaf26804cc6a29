"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They favour readability over performance and share no logic with the Spark implementation.
"""

from collections.abc import Sequence

from wearline.schema import CHANNELS, READING_COLUMNS, SENSORS


def format_columns(
    template: str, columns: Sequence[str] = CHANNELS, separator: str = ", "
) -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(column) for column in columns)


def nullify_non_finite_sql(table: str) -> str:
    """Build a query that replaces NaN and infinite channel values in ``table`` with null."""
    return f"SELECT * REPLACE ({format_columns('IF(isfinite({0}), {0}, NULL) AS {0}')}) FROM {table}"


def unpivot_sql(table: str, columns: Sequence[str] = CHANNELS) -> str:
    """Build a query that unpivots ``columns`` into ``channel`` (name) and ``x`` (value)."""
    names = format_columns("'{0}'", columns)
    values = format_columns("{0}::DOUBLE", columns)
    return (
        f"SELECT *, unnest([{names}]) AS channel, unnest([{values}]) AS x FROM {table}"
    )


def least_squares_sql(name: str, samples_sql: str) -> str:
    """Build least-squares regression CTEs ending in ``name(model, n_train, weights, intercept)``.

    ``samples_sql`` must return ``(model, x, y)``, where ``x`` is a list of feature values. The
    normal equations are solved by Gauss-Jordan elimination, one pivot per recursion step. The
    intercept is null if there is no unique solution.
    """
    return f"""
{name}_rows AS MATERIALIZED (
    SELECT model, list_append(x, y::DOUBLE) AS v FROM ({samples_sql})
    WHERE list_count(x) = len(x) AND y IS NOT NULL),
{name}_covariances AS (
    SELECT model, i, j, covar_pop(a, b) AS c, avg(a) AS mean, count(*) AS n
    FROM (SELECT model, i, a, unnest(v) AS b, generate_subscripts(v, 1) AS j
          FROM (SELECT *, unnest(v) AS a, generate_subscripts(v, 1) AS i FROM {name}_rows))
    GROUP BY ALL),
{name}_system AS (
    SELECT model, n, list(mean ORDER BY i) AS means, list(r ORDER BY i) AS start
    FROM (SELECT model, n, i, any_value(mean) AS mean, list(c ORDER BY j) AS r
          FROM {name}_covariances GROUP BY ALL)
    GROUP BY ALL),
{name}_steps AS (
    SELECT *, start AS m, 1 AS k FROM {name}_system
    UNION ALL
    SELECT model, n, means, start,
           list_transform(m, lambda r, i: list_transform(r, lambda c, j:
               IF(i = k, c / m[k][k], c - r[k] * m[k][j] / m[k][k]))),
           k + 1
    FROM {name}_steps WHERE k < len(m) AND m[k][k] > 1e-10 * start[k][k]),
{name}_weights AS (
    SELECT model, list_transform(m[:-2], lambda r: r[-1]) AS weights
    FROM {name}_steps WHERE k = len(m)),
{name} AS (
    SELECT model, n AS n_train, weights,
           means[-1] - list_dot_product(weights, means[:-2]) AS intercept
    FROM {name}_system LEFT JOIN {name}_weights USING (model))"""


def select_channels_sql(
    positions: str = "(SELECT list(no ORDER BY no) FROM features)",
) -> str:
    """Build an expression that lists a row's channel values at the given positions."""
    return f"list_select([{format_columns('{0}')}], {positions})"


def latest_values_sql(order_by: str = "time_cycles, row_id") -> str:
    """Build aggregate expressions for each channel's last non-null value."""
    return format_columns(
        f"last({{0}} ORDER BY {order_by}) FILTER ({{0}} IS NOT NULL) AS {{0}}"
    )


# Linear prediction for the feature vector x, using the joined intercept and weights.
PREDICT = """IF(list_count(x) = len(x),
    intercept + list_dot_product(weights, list_transform(x, lambda c: coalesce(c, 0))), NULL)"""

LAST_FIVE_WINDOW = (
    "PARTITION BY unit_number ORDER BY time_cycles, row_id ROWS 4 PRECEDING"
)
HAS_KEYS = "unit_number IS NOT NULL AND time_cycles IS NOT NULL"

ERROR_METRICS = """
    sqrt(avg((prediction - true_rul) ** 2)) AS rmse, avg(abs(prediction - true_rul)) AS mae"""
R_SQUARED = """
    CASE WHEN count(prediction - true_rul) < 2 THEN NULL
         WHEN regr_syy(true_rul, prediction) = 0 THEN bool_and(prediction = true_rul)::DOUBLE
         ELSE 1 - sum((prediction - true_rul) ** 2) / regr_syy(true_rul, prediction) END AS r2"""

FLEET_CTES = f"""
WITH RECURSIVE
train AS ({nullify_non_finite_sql("train_readings")}),
test AS ({nullify_non_finite_sql("test_readings")}),
truth AS (SELECT unit_number, rul AS true_rul FROM test_truth),
channel_names AS (
    SELECT unnest({list(CHANNELS)}) AS channel, unnest(range(1, {len(CHANNELS) + 1})) AS no),
channels AS (
    SELECT channel, no, count(DISTINCT x) AS n_distinct,
           min(x) FILTER (unit_number IS NOT NULL) AS lo,
           max(x) FILTER (unit_number IS NOT NULL) AS hi
    FROM channel_names LEFT JOIN ({unpivot_sql("train")}) USING (channel) GROUP BY ALL),
features AS (SELECT *, IF(hi = lo, 1, hi - lo) AS span FROM channels WHERE n_distinct > 1),
live_sensors AS (SELECT channel FROM features WHERE channel IN {SENSORS}),
labelled AS (
    SELECT *, max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles AS life_left,
           IF(life_left > 120, 120, life_left) AS rul
    FROM train WHERE unit_number IS NOT NULL),
histories AS (SELECT * FROM labelled WHERE time_cycles IS NOT NULL),
lifespans AS (SELECT unit_number, max(time_cycles) AS lifespan FROM histories GROUP BY ALL),
in_service AS (SELECT * FROM test WHERE {HAS_KEYS}),
observed AS (
    SELECT unit_number, max(time_cycles) AS last_cycle, {latest_values_sql()}
    FROM in_service GROUP BY unit_number)"""

LINEAR_MODEL_CTES = f"""{FLEET_CTES},
{least_squares_sql("fit", f"SELECT 0 AS model, {select_channels_sql()} AS x, rul AS y FROM histories")}"""


def predictions_sql(table: str) -> str:
    """Build a query that adds a ``prediction`` column to ``table`` using ``LINEAR_MODEL_CTES``."""
    inputs_sql = f"SELECT *, 0 AS model, {select_channels_sql()} AS x FROM {table}"
    return f"SELECT *, {PREDICT} AS prediction FROM ({inputs_sql}) LEFT JOIN fit USING (model)"


def _parse_integer_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^([+-]?[0-9]+)(\.0*)?$', 1) AS BIGINT)"


_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELDS = r"regexp_extract_all(line_text, '[^ \t\n\v\f\r]+')"
_CHANNEL_FIELDS = ", ".join(
    f"IF(regexp_full_match(f[{i}], '{_DECIMAL_PATTERN}'), try_cast(f[{i}] AS DOUBLE), NULL) AS {channel}"
    for i, channel in enumerate(CHANNELS, start=3)
)

DELIVERY_CTES = f"""
WITH RECURSIVE
fields AS (
    SELECT 'train' AS split_name, *, {_FIELDS} AS f FROM train_lines
    UNION ALL SELECT 'test', *, {_FIELDS} FROM test_lines),
typed AS (
    SELECT split_name, dataset, line_no, {_parse_integer_sql("f[1]")} AS unit_number,
           {_parse_integer_sql("f[2]")} AS time_cycles, {_CHANNEL_FIELDS},
           len(f)::INTEGER AS n_fields, line_text,
           CASE WHEN n_fields = 0 THEN 'blank'
                WHEN n_fields > {len(READING_COLUMNS)} THEN 'surplus_fields'
                WHEN unit_number IS NULL THEN 'bad_unit'
                WHEN time_cycles IS NULL THEN 'bad_cycle' END AS reason
    FROM fields),
accepted AS (
    SELECT * EXCLUDE (n_fields, line_text, reason) FROM ({nullify_non_finite_sql("typed")}) WHERE reason IS NULL),
keyed_truth AS (
    SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY line_no) AS unit_number,
           IF(len(f) = 1, {_parse_integer_sql("f[1]")}, NULL) AS rul
    FROM (SELECT *, {_FIELDS} AS f FROM rul_lines) WHERE len(f) > 0)"""

NULL_CHANNEL_COUNT = format_columns("({0} IS NULL)::INTEGER", separator=" + ")
