"""Test helpers for building small tables and comparing results with reference SQL or each other."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from termbook.definitions import get_sql_definition
from termbook.sources.schemas import SCHEMAS
from termbook.workspace import session_settings

Rows = Sequence[Mapping[str, object]]


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build a source table. Omitted columns are null; timestamps and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[name])

    def cast_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return value

    converted = [
        {key: cast_value(row[key], schema.field(key).type) for key in row}
        for row in rows
    ]
    return pa.Table.from_pylist(converted, schema)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert ``table`` to a DataFrame, keeping timezone-naive timestamps as TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts, preserving row order."""
    return df.toArrow().to_pylist()


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, folder: str | Path) -> pa.Table:
    """Run the SQL definition ``name`` against the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        return pa.table(connection.sql(get_sql_definition(name)))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Only floats have a tolerance."""

    def sort_key(row: Mapping[str, object]) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        close_floats = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and isinstance(expected_row.get(name), float)
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12)
        }
        assert {
            **actual_row,
            **close_floats,
        } == expected_row, f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference(result: pa.Table, name: str, folder: str | Path) -> None:
    """Assert that ``result`` matches the columns, types and rows of SQL definition ``name``."""
    expected = run_reference_sql(name, folder)
    assert result.column_names == expected.column_names
    for field, expected_field in zip(result.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_nested(
            field.type
        ), f"{field} is not {expected_field}"
    assert_same_rows(result.to_pylist(), expected.to_pylist())


@contextmanager
def scratch_in(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Temporarily use ``folder`` as the session's shared scratch (checkpoint) directory."""
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {"spark.checkpoint.dir": str(folder)}),
    ):
        yield


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on ``df``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()
