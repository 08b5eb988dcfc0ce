"""Date-stamped CSV datasets that round-trip losslessly."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termbook.sinks.folder import Folder, validate_name

# Readers skip files whose names start with an underscore.
_SCHEMA_FILE = "_schema.json"

# Standard CSV. By default, Spark escapes with backslashes, trims whitespace and truncates
# timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def write_csv(rows: DataFrame, root: str, name: str, day: date) -> str:
    """Write the dataset ``<root>/<name> <yyyyMMdd>`` and return its path.

    The output is staged and then replaces any previous run for that day, so the folder contains
    only the current files and any CSV reader can use it.
    """
    folder = Folder(rows.sparkSession, root)
    with folder.replacing(_dated_name(name, day)) as staging:
        write_dataset(rows, staging.path)
    return f"{folder.path}/{_dated_name(name, day)}"


def read_csv(spark: SparkSession, root: str, name: str, day: date) -> DataFrame:
    """Read the latest dataset written by :func:`write_csv` for ``day``."""
    return read_dataset(spark, f"{root}/{_dated_name(name, day)}")


def write_dataset(rows: DataFrame, path: str) -> None:
    """Write ``rows`` and the schema to a new folder. Each task writes its own CSV with a header."""
    rows.write.options(**_CSV_OPTIONS).csv(path)
    Folder(rows.sparkSession, path).create_text(_SCHEMA_FILE, rows.schema.json())


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with its saved schema, failing on a header mismatch or malformed record."""
    schema = StructType.fromJson(
        json.loads(Folder(spark, path).read_text(_SCHEMA_FILE))
    )
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def _dated_name(name: str, day: date) -> str:
    return f"{validate_name(name)} {day:%Y%m%d}"
