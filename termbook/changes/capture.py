"""Snapshot-based change data capture (CDC) for sources that only deliver full extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    first,
    raise_error,
    struct,
    when,
)

from termbook.sources.schemas import SchemaError, empty_to_null


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes between the ``old`` and ``new`` table snapshots.

    ``change_type`` is ``I``, ``U`` or ``D``. Inserts and updates contain the full new row, deletes
    contain only the ``keys``, and updates list their ``changed_columns``. Empty strings are treated
    as null and comparisons are null-safe. A schema mismatch raises :class:`SchemaError`
    immediately, while a null or duplicate key fails the job at execution time.
    """
    if dict(old.dtypes) != dict(new.dtypes):
        mismatched = sorted({name for name, _ in set(old.dtypes) ^ set(new.dtypes)})
        raise SchemaError(f"the extracts differ in the columns {', '.join(mismatched)}")
    value_columns = [name for name in old.columns if name not in keys]
    joined = _nest_rows_by_key(old, keys, "_old").join(
        _nest_rows_by_key(new, keys, "_new"), list(keys), "full"
    )
    column_diffs = (
        when(~col("_old")[name].eqNullSafe(col("_new")[name]), name)
        for name in value_columns
    )
    change_type = expr(
        "CASE WHEN _old IS NULL THEN 'I' WHEN _new IS NULL THEN 'D' ELSE 'U' END"
    )
    changed_columns = when(
        change_type == "U", array_compact(array(*column_diffs))
    ).otherwise(array())
    changes = joined.select(
        change_type.alias("change_type"),
        changed_columns.cast("array<string>").alias("changed_columns"),
        *(
            name if name in keys else col("_new")[name].alias(name)
            for name in old.columns
        ),
    )
    return changes.where("change_type != 'U' OR size(changed_columns) > 0")


def capture_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Write the snapshot diff as Parquet to the new folder ``output`` and return it.

    See :func:`diff_snapshots` for the output format.
    """
    diff_snapshots(old, new, keys).write.parquet(output)
    return old.sparkSession.read.parquet(output)


def _nest_rows_by_key(
    snapshot: DataFrame, keys: Sequence[str], alias: str
) -> DataFrame:
    """Return each key with its full row nested in a struct column named ``alias``.

    The check for null or duplicate keys reuses the shuffle that the subsequent join needs.
    """
    is_valid = expr(
        " AND ".join(["count(*) = 1", *(f"{key} IS NOT NULL" for key in keys)])
    )
    message = f"the {alias[1:]} extract has a null or repeated {', '.join(keys)}"
    row = when(is_valid, first(struct(*snapshot.columns))).otherwise(
        raise_error(message)
    )
    return empty_to_null(snapshot).groupBy(*keys).agg(row.alias(alias))
