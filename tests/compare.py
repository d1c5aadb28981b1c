"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the plan. Partial list aggregation buffers appear as ``buf``."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def read_stored_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table's latest successful write directly from Parquet, bypassing the library."""
    return spark.read.parquet(str(max(Path(table_path).glob("*/_SUCCESS")).parent))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only ``columns`` if given."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(value: object) -> str:
    """Build a sort key from all non-float values."""
    if isinstance(value, dict | list):
        return f"[{','.join(map(_sort_key, value.values() if isinstance(value, dict) else value))}]"
    return "" if isinstance(value, float) else repr(value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, dict):
        return list(actual) == list(expected) and all(
            _is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
