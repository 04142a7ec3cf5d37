"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quayside import Table, read_frame
from quayside.plans.bounded import create_metadata_df


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_metadata_df(spark, tuples, schema)


def _to_hashable(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset. Single-column DataFrames and Arrow tables give bare values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = [column.to_pylist() for column in rows.columns]
        rows = columns[0] if len(columns) == 1 else zip(*columns)
    return Counter(map(_to_hashable, rows))


def read_stored_rows(table: Table, *columns: str) -> Counter:
    df = read_frame(table, with_names=True)
    return to_multiset(df.select(*columns) if columns else df)


def list_table_data_files(table: Table) -> set[Path]:
    files = Path(table.location.removeprefix("file:")).rglob("part-*")
    return {file for file in files if "_temporary" not in file.parts}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing_at(owner: object, method: str) -> Iterator[None]:
    """Patch ``method`` to raise ``SimulatedCrash`` and assert that the block raises it."""
    with mock.patch.object(owner, method, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def to_duckdb_source(path: Path) -> str:
    """Return the quoted DuckDB path or glob for a Parquet file or directory."""
    return f"'{path}/*.parquet'" if path.is_dir() else f"'{path}'"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM {to_duckdb_source(path)}")
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_table = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    actual = to_multiset(df)
    expected = to_multiset(expected_table)
    assert (
        actual == expected
    ), f"surplus {[*actual - expected][:5]}, missing {[*expected - actual][:5]}"
