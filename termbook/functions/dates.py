"""Calendar arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Fractional months assume a 31-day month.
_MONTH_SECONDS = 31 * 24 * 60 * 60


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def next_day(timestamp: str) -> Column:
    """Add one day to ``timestamp``, preserving the time of day."""
    return expr(_next_day_sql(timestamp))


def months_between(end: str, start: str) -> Column:
    """Return the calendar months from ``start`` to ``end``, to 8 decimal places.

    The result is a whole number if both fall on the same day of the month or both are month ends.
    Spark's built-in ``months_between`` follows the same rule but uses the session time zone, so its
    result shifts around daylight saving transitions.
    """
    seconds = f"CAST({_seconds_between_sql(end, start)} AS DECIMAL(25,12))"
    return expr(f"CAST({seconds} / {_MONTH_SECONDS} AS DECIMAL(15,8))")


def term_months(start: str, end: str) -> Column:
    """Return the term length in months, including the end date.

    The result is rounded half away from zero to 1 decimal place. It may be zero or negative, and is
    null if either timestamp is null or the term exceeds 9999.9 months.
    """
    hundredths = (
        f"{_seconds_between_sql(_next_day_sql(end), start)} DIV {_MONTH_SECONDS // 100}"
    )
    return expr(f"TRY_CAST(({hundredths}) * 0.01 AS DECIMAL(5,1))")


def month_number(day: str) -> Column:
    """Return a sequential month index for ``day`` that increases by one each month."""
    return expr(f"year({day}) * 12 + month({day}) - 1")


def month_number_of(day: date) -> int:
    """Return the :func:`month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start(month_index: str) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return expr(
        f"add_months(DATE '2000-01-01', CAST({month_index} AS INT) - 2000 * 12)"
    )


def months_after(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(month_number_of(day) + months, 12)
    return date(year, month + 1, 1)


def _next_day_sql(timestamp: str) -> str:
    return f"({timestamp} + INTERVAL 24 HOURS)"


def _seconds_between_sql(end: str, start: str) -> str:
    """Build SQL for the whole seconds between two timestamps, treating every month as 31 days."""
    end_date = f"date({end})"
    start_date = f"date({start})"
    months = f"(year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date})"
    remainder = f"""
        CASE WHEN day({end_date}) = day({start_date})
               OR ({end_date} = last_day({end_date}) AND {start_date} = last_day({start_date}))
             THEN INTERVAL 0 SECONDS
             ELSE ({end} - CAST(trunc({end_date}, 'MONTH') AS TIMESTAMP_NTZ))
                - ({start} - CAST(trunc({start_date}, 'MONTH') AS TIMESTAMP_NTZ))
        END"""
    return f"CAST(({months}) * INTERVAL 31 DAYS + {remainder} AS BIGINT)"
