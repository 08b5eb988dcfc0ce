"""Ingest the sales tables into a validated, typed snapshot for downstream jobs."""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from termbook.sinks.store import TableStore
from termbook.sources.schemas import SALES_TABLES, empty_to_null, text_columns
from termbook.sources.tables import Extracts, Source, Tables, open_tables
from termbook.workspace import run_concurrently, scratch_folder


def load_snapshot(spark: SparkSession, source: Source, folder: str) -> TableStore:
    """Validate the ten sales tables and write them to ``folder``, with empty strings as null.

    The source is read once. The new snapshot is committed only after all tables are written, so a
    load that fails validation leaves the previous snapshot in place.
    """
    if isinstance(source, (str, os.PathLike)):
        source = Extracts(os.fspath(source))
    tables = open_tables(spark, source)
    store = TableStore(spark, folder)
    empty_counts = run_concurrently(
        spark, *(partial(_ingest_table, store, tables, name) for name in SALES_TABLES)
    )
    store.commit(emptied=dict(zip(SALES_TABLES, empty_counts)))
    return store


def open_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Open the latest committed snapshot in ``folder`` as a source for other jobs."""
    return Tables(TableStore(spark, folder).read)


def source_table_scan(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load a snapshot into ``output`` and return row, null and empty-string counts per column."""
    store = load_snapshot(spark, source, output or scratch_folder(spark, "snapshot"))
    return reduce(
        DataFrame.union, (_column_counts(store, name) for name in SALES_TABLES)
    )


def _ingest_table(store: TableStore, tables: Tables, name: str) -> dict[str, int]:
    """Write one table and return the number of empty strings converted to null per column."""
    raw_df = tables.raw(name)
    count_exprs = [
        expr(f"count_if({column} = '') AS {column}") for column in text_columns(raw_df)
    ]
    if not count_exprs:
        store.write(name, raw_df)
        return {}
    observation = Observation()
    store.write(name, empty_to_null(raw_df.observe(observation, *count_exprs)))
    return observation.get


def _column_counts(store: TableStore, name: str) -> DataFrame:
    empty_counts = store.notes["emptied"][name]
    column_stats_sql = ", ".join(
        f"""struct('{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_count,
                   {empty_counts.get(column, 0)}L AS emptied_count)"""
        for column in SALES_TABLES[name].names
    )
    stats_df = store.read(name).selectExpr(f"array({column_stats_sql}) AS counts")
    return stats_df.selectExpr("inline(counts)")
