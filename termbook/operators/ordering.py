"""Row numbers, running sums and lag/lead values for groups of any size.

A window function sorts each group in one task. Here the rows are first range-partitioned into
blocks of roughly equal size, so a large group spans many blocks. Each function runs within the
blocks and then applies a carryover from the group's other blocks. Only the first and last group of
a block can cross its boundaries, so the carryover has at most two rows per block, regardless of the
number of rows or groups, and is broadcast.

Call :func:`in_blocks` first, with the group columns leading the sort order. Rows may be filtered
between the other calls. Without group columns, Spark warns about an unpartitioned window; that
window only processes one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit

from termbook.operators.joins import join_group_summary
from termbook.workspace import materialize

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def in_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by``, which should be unique; add ``_block`` and ``_position``.

    The result is materialized because the partition boundaries come from a sample, and every later
    step must see the same boundaries.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _position",
        )
    )


def with_global_row_number(blocks: DataFrame, name: str) -> DataFrame:
    """Number all rows from 1 without shuffling them. ``blocks`` must not have been filtered."""
    block_sizes = blocks.groupBy("_block").count()
    offsets = block_sizes.selectExpr(
        "_block", f"sum(count) OVER (ORDER BY _block {_PRECEDING_FRAME}) AS _before"
    )
    row_number_sql = f"coalesce(_before, 0) + _position - shiftleft(bigint(_block), 33) + 1 AS {name}"
    return _join_block_carryover(blocks, offsets, ()).selectExpr(
        *blocks.columns, row_number_sql
    )


def with_group_start(
    df: DataFrame,
    position_column: str,
    per: Sequence[str],
    start: str,
    size: str = "_size",
) -> DataFrame:
    """Add each group's minimum ``position_column`` as ``start`` and its row count as ``size``.

    Only multi-row groups are looked up, so ``df`` is not shuffled if there are few of them.
    """
    groups = df.groupBy(*per).agg(
        F.min(position_column).alias(start), count("*").alias(size)
    )
    joined = join_group_summary(df, materialize(groups.where(f"{size} > 1")), per)
    return joined.withColumns(
        {start: coalesce(start, position_column), size: coalesce(size, lit(1))}
    )


def with_running_sum(
    blocks: DataFrame,
    name: str,
    value: str,
    per: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add a group's running sum of ``value`` (must be non-null), and optionally its ``total``."""
    block_sums = blocks.groupBy("_block", *per).agg(expr(f"sum({value}) AS _sum"))
    carryover = block_sums.selectExpr(
        "_block",
        *per,
        f"sum(_sum) OVER ({_cross_block_window(per)} {_PRECEDING_FRAME}) AS _before",
        f"sum(_sum) OVER ({_cross_block_window(per)} {_FULL_FRAME}) - _sum AS _elsewhere",
    ).where("_before != 0 OR _elsewhere != 0")
    window = _within_block_window(per)
    new_columns = [
        f"coalesce(_before, 0) + sum({value}) OVER ({window} {_RUNNING_FRAME}) AS {name}"
    ]
    if total:
        new_columns.append(
            f"coalesce(_elsewhere, 0) + sum({value}) OVER ({window} {_FULL_FRAME}) AS {total}"
        )
    return _join_block_carryover(blocks, carryover, per).selectExpr(
        *blocks.columns, *new_columns
    )


def with_row_number(blocks: DataFrame, name: str, per: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each group from 1."""
    return with_running_sum(blocks, name, "1", per)


def with_previous(
    blocks: DataFrame, name: str, value: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``value`` from the previous row in the group (lag), or null for the first row."""
    return _with_adjacent_value(blocks, name, value, per, shift="lag", edge="max_by")


def with_next(
    blocks: DataFrame, name: str, value: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``value`` from the next row in the group (lead), or null for the last row."""
    return _with_adjacent_value(blocks, name, value, per, shift="lead", edge="min_by")


def _with_adjacent_value(
    blocks: DataFrame, name: str, value: str, per: Sequence[str], shift: str, edge: str
) -> DataFrame:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    struct_sql = f"named_struct('value', {value})"
    boundary_values = blocks.groupBy("_block", *per).agg(
        expr(f"{edge}({struct_sql}, _position) AS _edge")
    )
    carryover = boundary_values.selectExpr(
        "_block", *per, f"{shift}(_edge) OVER ({_cross_block_window(per)}) AS _carried"
    ).where("_carried IS NOT NULL")
    adjacent_sql = f"coalesce({shift}({struct_sql}) OVER ({_within_block_window(per)}), _carried).value AS {name}"
    return _join_block_carryover(blocks, carryover, per).selectExpr(
        *blocks.columns, adjacent_sql
    )


def _join_block_carryover(
    blocks: DataFrame, carryover: DataFrame, per: Sequence[str]
) -> DataFrame:
    return join_group_summary(blocks, broadcast(carryover), ["_block", *per])


def _cross_block_window(per: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(per)} ORDER BY _block" if per else "ORDER BY _block"
    )


def _within_block_window(per: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(['_block', *per])} ORDER BY _position"
