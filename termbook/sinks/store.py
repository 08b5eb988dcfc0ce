"""A folder-based table store with atomic multi-table commits.

Spark writes every change to a new subfolder. A small versioned manifest then lists the subfolders
that make up each table, and readers scan those in the latest manifest. Partial writes are never
visible to readers, and an update rewrites only the affected shards. This module never deletes data;
:meth:`TableStore.unused_folders` lists the folders that a retention job can clean up.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termbook.operators.joins import join_group_summary
from termbook.sinks.folder import Folder, validate_name
from termbook.workspace import get_shuffle_partitions

# Tiered compaction: this many appends are merged into one, then this many merged results, and so
# on. This keeps the part count low while rewriting each row only a logarithmic number of times.
APPENDS_PER_MERGE = 8

_SHARD_PATH_SEGMENT = "/shard="


@dataclass
class _TableMetadata:
    schema: dict
    partition_by: list[str]
    format: str
    options: dict
    shard_by: str | None = None
    parts: list[str] = field(default_factory=list)
    appends: int = 0


def hash_shard_expr(rows: DataFrame, *keys: str) -> str:
    """Build a ``shard_by`` expression that hashes ``keys`` into one shard per shuffle partition."""
    return f"pmod(hash({', '.join(keys)}), {get_shuffle_partitions(rows)})"


class TableStore:
    """The latest committed snapshot of the tables in ``folder``, plus this instance's changes.

    Supports one writer at a time: a commit fails if another writer has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)
        self.version = self._latest_version()
        manifest = {"tables": {}, "notes": {}}
        if self.version:
            manifest = json.loads(
                self._folder.read_text(_commit_file_name(self.version))
            )
        self._tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        self.notes: dict = manifest["notes"]

    @property
    def names(self) -> list[str]:
        """The table names."""
        return list(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, oldest first."""
        return [f"{self._folder.path}/{part}" for part in self._table(name).parts]

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later changes do not affect the returned DataFrame."""
        table = self._table(name)
        return self._scan(table, table.parts)

    def read_shards(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the shards of a table that the rows of ``keys`` map to."""
        table = self._table(name)
        return self._scan(table, self._touched(table, keys))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
        options: Mapping[str, object] | None = None,
        shard_by: str | None = None,
    ) -> None:
        """Create or overwrite a table with ``rows``. ``options`` apply to both writes and reads.

        For a table that will be updated, use ``shard_by`` instead of ``partition_by``. It is a SQL
        expression that maps the key to a bounded set of integers, such as :func:`hash_shard_expr`.
        """
        schema = rows.schema.jsonValue()
        options = dict(options or {})
        table = _TableMetadata(schema, list(partition_by), format, options, shard_by)
        table.parts = self._new_parts(validate_name(name), table, rows)
        self._tables[name] = table

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table, periodically compacting recent writes."""
        table = self._table(name)
        self._rewrite(name, [], rows)
        table.appends += 1
        compaction_interval = APPENDS_PER_MERGE
        while table.appends % compaction_interval == 0:
            write_dirs = list(
                dict.fromkeys(
                    part.partition(_SHARD_PATH_SEGMENT)[0] for part in table.parts
                )
            )
            recent_dirs = tuple(write_dirs[-APPENDS_PER_MERGE:])
            recent_parts = [
                part for part in table.parts if part.startswith(recent_dirs)
            ]
            self._rewrite(
                name, recent_parts, self._scan(table, recent_parts).hint("rebalance")
            )
            compaction_interval *= APPENDS_PER_MERGE

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` into a table, matching on ``keys`` with null-safe equality."""
        self.replace(name, rows.select(*keys), rows)

    def replace(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows that match a row of ``keys`` (null-safe), then insert ``rows``."""
        table = self._table(name)
        affected_parts = self._touched(table, keys)
        retained_df = join_group_summary(
            self._scan(table, affected_parts), keys, keys.columns, "anti"
        )
        self._rewrite(name, affected_parts, retained_df.unionByName(rows))

    def start_afresh(self) -> None:
        """Clear all existing tables and notes so that the next commit excludes them."""
        self._tables, self.notes = {}, {}

    def commit(self, **notes: object) -> None:
        """Make pending changes visible to readers, storing ``notes`` as commit metadata."""
        self.notes |= notes
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps({"tables": tables, "notes": self.notes})
        self._folder.create_text(_commit_file_name(self.version + 1), manifest)
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List folders from superseded or incomplete writes. Older readers may still use them."""
        used = {part for table in self._tables.values() for part in table.parts}
        shard_parents = {part.partition(_SHARD_PATH_SEGMENT)[0] for part in used} - used
        existing = {
            f"{folder}/{child}"
            for folder in (*self.names, *shard_parents)
            for child in self._folder.children(folder)
        }
        return [
            f"{self._folder.path}/{part}"
            for part in sorted(existing - used - shard_parents)
        ]

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise FileNotFoundError(
                f"{self._folder.path} holds no complete table {name!r}"
            )
        return self._tables[name]

    def _touched(self, table: _TableMetadata, keys: DataFrame) -> list[str]:
        if table.shard_by is None:
            return table.parts
        # Cast keys to the table's types, because equal values of different types hash differently.
        types = {
            column.name: column.dataType for column in StructType.fromJson(table.schema)
        }
        typed_df = keys.select(
            [keys[key].cast(types[key]) for key in keys.columns if key in types]
        )
        shards = {
            str(shard)
            for (shard,) in typed_df.selectExpr(table.shard_by).distinct().collect()
        }
        return [
            part
            for part in table.parts
            if part.partition(_SHARD_PATH_SEGMENT)[2] in shards
        ]

    def _rewrite(self, name: str, parts: Sequence[str], rows: DataFrame) -> None:
        table = self._table(name)
        superseded_parts = set(parts)
        retained_parts = [part for part in table.parts if part not in superseded_parts]
        table.parts = retained_parts + self._new_parts(name, table, rows)

    def _new_parts(
        self, name: str, table: _TableMetadata, rows: DataFrame
    ) -> list[str]:
        write_dir = f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        if table.shard_by:
            rows = rows.selectExpr("*", f"{table.shard_by} AS shard").hint(
                "rebalance", "shard"
            )
        writer = rows.write.partitionBy(
            ["shard"] if table.shard_by else table.partition_by
        )
        writer.format(table.format).options(**table.options).save(
            f"{self._folder.path}/{write_dir}"
        )
        if table.shard_by:
            return [
                f"{write_dir}/{shard}" for shard in self._folder.children(write_dir)
            ]
        return [write_dir]

    def _scan(self, table: _TableMetadata, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = (
            self.spark.read.format(table.format).options(**table.options).schema(schema)
        )
        rows = reader.load([f"{self._folder.path}/{part}" for part in parts])
        # Restore the column order, because Spark moves partition columns to the end.
        return (
            rows.select(*(f"`{name}`" for name in schema.names))
            if table.partition_by
            else rows
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _commit_file_name(version: int) -> str:
    return f"_commits/{version:06d}.json"
