"""Helpers for comparing Spark results with each other, with literals and with DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from citymetrics.session import temporary_settings

TABLES = [
    "poll_targets",
    "raw_coord_data",
    "raw_traffic_data",
    "raw_weather_data",
    "traffic_landing",
    "traffic_payloads",
    "weather_landing",
    "weather_payloads",
]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def records(df: DataFrame) -> list[dict]:
    """Return the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(to_tuples(data, *columns))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_rows = to_multiset(actual, *exact_columns)
        expected_rows = to_multiset(expected, *exact_columns)
        pytest.fail(
            f"{actual_rows.total()} rows, expected {expected_rows.total()}\n"
            f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-9)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    force_shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(df.sparkSession, force_shuffle_conf):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def list_data_files(folder: str | Path) -> set[str]:
    """List the Parquet files under a folder. Spark's unique file names make rewrites detectable."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}
