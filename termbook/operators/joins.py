"""Skew handling for two kinds of join where adaptive query execution (AQE) can't split hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from termbook.workspace import get_shuffle_partitions

# Approximate row count at which a key is considered hot, and the target size of each salt bucket.
ROWS_PER_SLICE = 100_000
SAMPLED_ROWS_PER_SALT = 100

_MAX_HOT_KEYS = 10_000


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per key, using null-safe equality.

    This is the library's replacement for a window over a whole group, which would move the group
    into one task. A plain join would do the same: it reuses the partitioning of the summary's
    aggregation, and AQE only splits a hot key when both sides of a join come directly from a
    shuffle. Null-safe keys hash differently, which forces a cheap extra shuffle of the summary and
    lets AQE split the hot key. A summary that turns out to be small at runtime is broadcast.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = rows.join(summary.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def salted_left_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left join ``rows`` to a table with skewed join keys and a unique ``id_column``.

    Spark never splits the right side of a left join. The hottest keys in ``right`` are therefore
    found by sampling and salted, and matching left rows are replicated to every salt bucket. The
    sample only affects how the work is distributed; the result is the same as a plain left join.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(right, keys, id_column)
    salted_right = right.join(hot_keys, keys, "left").selectExpr(
        *right.columns, f"pmod(xxhash64({id_column}), coalesce(_slices, 1)) AS _slice"
    )
    replicated_left = rows.join(hot_keys, keys, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    )
    joined = replicated_left.join(salted_right, [*keys, "_slice"], "left")
    # A hot key always has matches, so an empty salt bucket must not produce an unmatched row.
    return joined.where(f"_slices IS NULL OR {id_column} IS NOT NULL").drop(
        "_slice", "_slices"
    )


def _find_hot_keys(df: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    """Return a bounded broadcast table of hot ``keys`` and their salt bucket counts, ``_slices``.

    Sampling by a hash of the id is deterministic, so both sides of the join see the same sample.
    """
    is_sampled = f"pmod(hash({id_column}), {ROWS_PER_SLICE}) < {SAMPLED_ROWS_PER_SALT}"
    counts = df.where(is_sampled).dropna(subset=keys).groupBy(*keys).count()
    hot_keys = counts.where(f"count >= {SAMPLED_ROWS_PER_SALT}").orderBy(
        desc("count"), *keys
    )
    salt_count_sql = f"least(ceil(count / {SAMPLED_ROWS_PER_SALT}), {4 * get_shuffle_partitions(df)}) AS _slices"
    return broadcast(hot_keys.limit(_MAX_HOT_KEYS).selectExpr(*keys, salt_count_sql))
