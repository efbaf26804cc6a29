"""Helpers for building small inputs, running DuckDB reference queries and comparing results."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from wearline.operators.reduction import FAN_IN_SETTING
from wearline.operators.skew import SEGMENT_ROWS_SETTING
from wearline.plans.shared_sql import FLEET_CTES
from wearline.runtime import settings, create_local_df
from wearline.schema import CYCLE, RUL, UNIT

# Force the large-table code paths: group splitting, salted joins and multi-stage merges.
LARGE_INPUT_CONF = {
    SEGMENT_ROWS_SETTING: 1,
    FAN_IN_SETTING: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}


def run_cases_concurrently(
    request, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(name)`` for each selected case of a test class, from a class-scoped fixture.

    Jobs on tiny tables are dominated by single-threaded planning, so concurrency saves minutes.
    """
    cases = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_case, name)
            for name in (c.callspec.params["name"] for c in cases)
        }
        pool.shutdown(cancel_futures=True)


def readings(spark, rows, channels=("x",)):
    """Create a DataFrame from (unit, cycle, channels...) rows, with the row index as ``row_id``."""
    columns = ["row_id bigint", f"{UNIT} bigint", f"{CYCLE} bigint"]
    schema = ", ".join([*columns, *(f"{channel} double" for channel in channels)])
    return create_local_df(spark, [(i, *row) for i, row in enumerate(rows)], schema)


def training_examples(data_dir: str) -> tuple[pd.DataFrame, pd.Series, pd.Series]:
    """Compute the scaled features, labels and units of the complete training rows without Spark."""
    ranges = run_sql(
        f"{FLEET_CTES} SELECT * FROM features ORDER BY no", data_dir
    ).to_pandas()
    df = run_sql(f"{FLEET_CTES} SELECT * FROM histories", data_dir).to_pandas()
    df = df.dropna(subset=ranges.channel)
    scaled = (df[ranges.channel] - ranges.lo.values) / ranges.span.values
    return scaled, df[RUL].astype(float), df[UNIT]


def root_mean_square(errors) -> float:
    """Compute the RMSE from the given errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_scanned_rows(df, column: str) -> int:
    """Execute ``df`` and count the rows output by scans that include ``column``."""
    return _sum_plan_metric(df, "Scan", "numOutputRows", column)


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles that include ``column``."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten", column)


def _sum_plan_metric(df, node_prefix: str, metric: str, column: str) -> int:
    def sum_subtree(node) -> int:
        field_names = node.schema().fieldNames()
        is_match = node.nodeName().startswith(node_prefix) and column in list(
            field_names
        )
        children = node.children()
        node_value = node.metrics().apply(metric).value() if is_match else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        query = df.select("*")
        query.toArrow()
        return sum_subtree(query._jdf.queryExecution().executedPlan())


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_type_name(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        f.name for f in table.schema if not _type_name(f.type).endswith("double")
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), name
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-7, err_msg=name)
    else:
        np.testing.assert_array_equal(actual, expected, name)
