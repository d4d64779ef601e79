"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.sizing import create_local_df
from shelflens.sources import schemas


def make_table_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, schemas.TABLES[name])


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in schemas.TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row: tuple) -> list:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return math.inf if math.isnan(value) else round(value, 7)
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, normalize(value)) for value in row]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def compute_integer_quantiles(values: Sequence[int]) -> list[int]:
    """Compute the median, p95 and p99 with exact arithmetic, then truncate them to integers."""
    percentiles = statistics.quantiles(map(Fraction, values), n=100, method="inclusive")
    return [int(percentiles[percent - 1]) for percent in (50, 95, 99)]


def macro_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    classes = np.union1d(labels, predictions)
    return np.mean(
        [
            2
            * np.sum((labels == c) & (predictions == c))
            / (np.sum(labels == c) + np.sum(predictions == c))
            for c in classes
        ]
    )


def rmse(ratings: np.ndarray, predictions: np.ndarray) -> float:
    return math.sqrt(np.mean((ratings - predictions) ** 2))


def get_physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, work: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` with the parameters of each selected test in the module and yield futures keyed by test name.

    Calls run concurrently in a small thread pool, since a single query over small tables underutilizes the cores.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            item.name: pool.submit(work, **item.callspec.params)
            for item in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
