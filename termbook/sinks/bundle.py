"""Bundles: ordered collections of named sheets that are published together.

A bundle is stored as encrypted data, plain Parquet or plain CSV. Its format is fixed on first
write, so an encrypted bundle never contains plaintext from a previous or interrupted run.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from termbook.sinks.dated_csv import read_dataset, write_dataset
from termbook.sinks.folder import Folder, validate_name
from termbook.sinks.protection import (
    EncryptionKey,
    encrypt_rows,
    count_encrypted_rows,
    unprotect,
    unprotect_single_rows,
)
from termbook.sinks.store import TableStore
from termbook.workspace import run_concurrently

_log = logging.getLogger(__name__)

_FORMAT_FILE = "_form"
_SHEETS_FILE = "_sheets.json"


class BundleFormatError(ValueError):
    """Raised when a bundle with the same name already exists in a different format."""


class BundleWriter:
    """Writer for the bundle ``<root>/<name>``. Writes are not visible to readers until published.

    An existing bundle with the same name stays readable until the new one supersedes it.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, secret: str | None
    ) -> None:
        folder = Folder(spark, f"{root}/{validate_name(name)}")
        _ensure_format_marker(
            folder, "plain Parquet" if secret is None else "protected"
        )
        self._store = TableStore(spark, folder.path)
        self._store.start_afresh()
        self._key = None if secret is None else EncryptionKey(secret)
        self._schemas: dict[str, dict] = {}

    def add(self, sheets: Mapping[str, DataFrame]) -> None:
        """Write ``sheets`` concurrently and add them to the bundle in the given order."""
        write_tasks = (
            partial(
                self._store.write,
                sheet,
                encrypt_rows(df, self._key) if self._key else df,
            )
            for sheet, df in sheets.items()
        )
        run_concurrently(self._store.spark, *write_tasks)
        self._schemas |= {sheet: df.schema.jsonValue() for sheet, df in sheets.items()}

    def publish(self) -> dict[str, str]:
        """Commit the bundle and return the path of each sheet."""
        key_info = self._key.lock if self._key else None
        self._store.commit(
            schemas=self._schemas, lock=key_info, in_blocks=key_info is not None
        )
        paths = {sheet: self._store.paths(sheet)[0] for sheet in self._schemas}
        _log.info("published %s", paths)
        return paths


class Bundle:
    """Reader for a published bundle. Encrypted bundles require their secret."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, secret: str | None = None
    ):
        self.name = name
        self._store = TableStore(spark, f"{root}/{name}")
        if not self._store.version:
            raise FileNotFoundError(f"no bundle {name!r} is published in {root}")
        key_info = self._store.notes["lock"]
        self._key = EncryptionKey.unlock(key_info, secret) if key_info else None
        self._in_blocks = self._store.notes.get("in_blocks", False)

    @property
    def sheets(self) -> list[str]:
        """The sheet names, in order."""
        return list(self._store.notes["schemas"])

    def read(self, sheet: str, in_order: bool = False) -> DataFrame:
        """Read a sheet. ``in_order`` restores the original row order at the cost of a sort."""
        df = self._store.read(sheet)
        if in_order:
            file_number = expr("int(split_part(_metadata.file_name, '-', 2))")
            df = df.orderBy(file_number, "_metadata.file_name", "_metadata.row_index")
        if self._key is None:
            return df
        decrypt = unprotect if self._in_blocks else unprotect_single_rows
        return decrypt(
            df, self._key, StructType.fromJson(self._store.notes["schemas"][sheet])
        )

    def row_count(self, sheet: str) -> DataFrame:
        """Return the sheet's ``row_count`` as a single-row DataFrame, without decrypting it."""
        stored_df = self._store.read(sheet)
        if self._in_blocks:
            return count_encrypted_rows(stored_df)
        return stored_df.selectExpr("count(*) AS row_count")


def write_bundle(
    spark: SparkSession,
    sheets: Mapping[str, DataFrame],
    root: str,
    name: str,
    secret: str | None,
) -> dict[str, str]:
    """Publish ``sheets`` in order and return their paths. Other bundles are unaffected."""
    writer = BundleWriter(spark, root, name, secret)
    writer.add(sheets)
    return writer.publish()


def write_csv_bundle(
    spark: SparkSession, sheets: Mapping[str, DataFrame], root: str, name: str
) -> dict[str, str]:
    """Publish ``sheets`` as plain CSV folders ``<root>/<name>/<sheet>`` and return their paths."""
    target = Folder(spark, f"{root}/{validate_name(name)}")
    _validate_format(target, "CSV")
    with Folder(spark, root).replacing(name) as staging:
        _ensure_format_marker(staging, "CSV")
        write_tasks = (
            partial(write_dataset, df, f"{staging.path}/{validate_name(sheet)}")
            for sheet, df in sheets.items()
        )
        run_concurrently(spark, *write_tasks)
        staging.create_text(_SHEETS_FILE, json.dumps(list(sheets)))
    paths = {sheet: f"{target.path}/{sheet}" for sheet in sheets}
    _log.info("published %s", paths)
    return paths


def read_csv_bundle(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame]:
    """Read the sheets of a CSV bundle, in order."""
    sheets = json.loads(Folder(spark, f"{root}/{name}").read_text(_SHEETS_FILE))
    return {sheet: read_dataset(spark, f"{root}/{name}/{sheet}") for sheet in sheets}


def published_bundles(spark: SparkSession, root: str) -> list[str]:
    """List the names of the fully published bundles in ``root``."""
    folder = Folder(spark, root)
    return [
        name
        for name in folder.children()
        if folder.has(f"{name}/{_SHEETS_FILE}")
        or "schemas" in TableStore(spark, f"{root}/{name}").notes
    ]


def _ensure_format_marker(folder: Folder, bundle_format: str) -> None:
    _validate_format(folder, bundle_format)
    if not folder.has(_FORMAT_FILE):
        folder.create_text(_FORMAT_FILE, bundle_format)


def _validate_format(folder: Folder, expected: str) -> None:
    if folder.has(_FORMAT_FILE) or folder.children():
        actual = (
            folder.read_text(_FORMAT_FILE) if folder.has(_FORMAT_FILE) else "unknown"
        )
        if actual != expected:
            raise BundleFormatError(
                f"{folder.path} holds {actual} sheets and cannot take {expected} ones"
            )
