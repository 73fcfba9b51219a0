"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm import statements
from isotherm.session import create_local_dataframe
from isotherm.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after the start of 2024."""
    return START + timedelta(hours=offset)


def make_series(
    spark: SparkSession, values: Sequence, hours: Iterable[float] | None = None
) -> DataFrame:
    """Build a single-station series ``x`` with rows in reverse order. Timestamps default to consecutive hours."""
    hours = range(len(values)) if hours is None else hours
    rows = [("A", hour(offset), value) for offset, value in zip(hours, values)]
    return create_local_dataframe(
        spark, rows[::-1], "station_id string, obs_time timestamp_ntz, x double"
    )


def collect_column(
    df: DataFrame, column: str, order_by: str | Sequence[str] = "obs_time"
) -> list:
    """Collect a column's values into a list, sorted by ``order_by``."""
    order_by = [order_by] if isinstance(order_by, str) else order_by
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to a pandas DataFrame sorted by ``order_by``."""
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_inputs(input_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_statement(statement_name: str, input_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(
            statements.build_statement(statement_name)
        ).to_arrow_table()


def assert_matches_statement(
    actual: pa.Table, statement_name: str, input_dir: str
) -> None:
    """Assert that a job's result matches the result of its reference SQL statement."""
    assert_same_rows(actual, run_statement(statement_name, input_dir))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    exact_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.type.num_fields:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if name in exact_cols:
            assert actual_col.equals(expected_col), name
        else:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
