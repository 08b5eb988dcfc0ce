"""A common interface for reading source tables from files, DataFrames or JDBC."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from termbook.settings import Settings
from termbook.sources.schemas import SCHEMAS, enforce_schema, empty_to_null
from termbook.workspace import materialize


@dataclass(frozen=True)
class Extracts:
    """Files at ``<folder>/<table>.<format>``, validated against the declared schemas on read.

    ``format`` is any format Spark supports, and ``options`` are passed to its reader. With
    ``text_ids``, IDs are opaque strings that are compared exactly.
    """

    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    text_ids: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` and enforce its schema."""
        reader = spark.read.format(self.format).options(**self.options)
        return enforce_schema(
            reader.load(f"{self.folder}/{table}.{self.format}"), table, self.text_ids
        )


@dataclass(frozen=True)
class Frames:
    """Caller-supplied DataFrames by table name, validated against the declared schemas on read."""

    frames: Mapping[str, DataFrame]
    text_ids: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the DataFrame for ``table`` with its schema enforced."""
        return enforce_schema(self.frames[table], table, self.text_ids)


@dataclass(frozen=True)
class Database:
    """A JDBC source that connects with the caller's credentials.

    Attributes:
        url: The JDBC URL.
        options: Spark JDBC reader options, such as ``user`` and ``password``.
        relations: Overrides for tables whose name or column names differ in the database. Each
            value is a table name or a parenthesized subquery with an alias.
        connections: The number of range partitions used to read a table in parallel.
        split_columns: The numeric or timestamp partition column for each table, defaulting to its
            first column. Tables with string IDs are partitioned only if listed here.
        text_ids: Whether IDs are strings instead of numbers.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    split_columns: Mapping[str, str] = field(default_factory=dict)
    text_ids: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` and enforce its schema. Filters are pushed down to the database."""
        relation = self.relations.get(table, table)
        split_column = self.split_columns.get(
            table, None if self.text_ids else SCHEMAS[table][0].name
        )
        df = self._load(
            spark, dbtable=relation, **self._split(spark, relation, split_column)
        )
        return enforce_schema(df, table, self.text_ids)

    def query(
        self, spark: SparkSession, sql: str, split_column: str | None = None
    ) -> DataFrame:
        """Run ``sql`` in the database, partitioning the read on ``split_column`` if given."""
        relation = f"({sql}\n) selected"
        return self._load(
            spark, dbtable=relation, **self._split(spark, relation, split_column)
        )

    def _split(
        self, spark: SparkSession, relation: str, column: str | None
    ) -> dict[str, object]:
        if column is None or self.connections == 1:
            return {}
        bounds = self.query(
            spark, f"SELECT MIN({column}) lo, MAX({column}) hi FROM {relation}"
        )
        lower_bound, upper_bound = bounds.selectExpr("string(lo)", "string(hi)").first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound.partition(".")[0],
            "upperBound": upper_bound.partition(".")[0],
            "numPartitions": self.connections,
        }

    def _load(self, spark: SparkSession, **overrides: object) -> DataFrame:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return (
            spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **overrides})
            .load()
        )


class Tables:
    """Source tables by name. ``tables[name]`` has the declared types and empty strings as null."""

    def __init__(self, loader: Callable[[str], DataFrame], share: bool = False) -> None:
        self._shared: dict[tuple, DataFrame] | None = {} if share else None
        self._raw = cache(loader)
        self._clean = cache(lambda name: empty_to_null(self._raw(name)))

    def __getitem__(self, name: str) -> DataFrame:
        return self._clean(name)

    def raw(self, name: str) -> DataFrame:
        """Return the table without converting empty strings to null."""
        return self._raw(name)

    def where(self, name: str, condition: Column | str) -> DataFrame:
        """Filter before converting empty strings to null, so string predicates are pushed down."""
        return empty_to_null(self._raw(name).where(condition))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables replaced."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self._raw(name)
        )

    def sharing(self) -> Tables:
        """Return a copy that computes derived results once and reuses them across jobs."""
        return Tables(self._raw, share=True)

    def derive(
        self, plan: Callable[[Tables, Settings], DataFrame], settings: Settings
    ) -> DataFrame:
        """Apply ``plan`` lazily, or materialize it once in scratch space if sharing is enabled."""
        if self._shared is None:
            return plan(self, settings)
        cache_key = (plan, repr(settings))
        if cache_key not in self._shared:
            self._shared[cache_key] = materialize(plan(self, settings))
        return self._shared[cache_key]


Source = (
    str | os.PathLike | Extracts | Frames | Database | Tables | Mapping[str, DataFrame]
)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open ``source`` lazily, so each table is read only by the jobs that use it.

    A plain path is treated as a folder of ``<table>.parquet`` files that already have the declared
    types, and is read without validation. Wrap it in :class:`Extracts` to enforce the schemas.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        source = Frames(source)
    if isinstance(source, (Extracts, Frames, Database)):
        return Tables(lambda name: source.read(spark, name))
    return Tables(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{source}/{name}.parquet"
        )
    )
