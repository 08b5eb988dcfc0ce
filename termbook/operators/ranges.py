"""Aggregation over day or month ranges, without exploding each range into one row per period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def sum_overlapping_ranges(
    ranges: DataFrame, per: Sequence[str], **measures: str
) -> DataFrame:
    """Sum overlapping ranges into non-overlapping intervals with constant totals.

    Each row's ``measures`` (name: non-null SQL expression) apply to the half-open integer range
    ``[start, stop)``. The result has one row per group and range boundary, with the totals from
    that boundary, ``start``, until the next one, ``stop``. The last interval of a group has zero
    totals and a null ``stop``.

    Each range becomes two deltas, which are summed per point before the shuffle. The window then
    processes at most one row per calendar point, regardless of the number of ranges in the group.
    """
    start_deltas_sql = ", ".join(
        f"{value} AS {name}" for name, value in measures.items()
    )
    stop_deltas_sql = ", ".join(
        f"-({value}) AS {name}" for name, value in measures.items()
    )
    deltas = ranges.selectExpr(
        *per,
        f"inline(array(struct(start AS point, {start_deltas_sql}), struct(stop AS point, {stop_deltas_sql})))",
    )
    net_deltas = deltas.groupBy(*per, "point").agg(
        *(expr(f"sum({n}) AS {n}") for n in measures)
    )
    window = f"PARTITION BY {', '.join(per)} ORDER BY point"
    return net_deltas.selectExpr(
        *per,
        "point AS start",
        f"lead(point) OVER ({window}) AS stop",
        *(f"sum({name}) OVER ({window}) AS {name}" for name in measures),
    )


def explode_ranges(ranges: DataFrame, name: str, last: int) -> DataFrame:
    """Explode each range into one row per point, up to and including ``last``."""
    return ranges.where(f"start <= {last}").selectExpr(
        "*", f"explode(sequence(start, least(stop - 1, {last}))) AS {name}"
    )
