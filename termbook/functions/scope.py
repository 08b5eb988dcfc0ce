"""Filter predicates that select the agreements and order lines in scope.

They work on both raw and cleaned text, so they can be applied directly to a scan and pushed down to
Parquet or the database. String comparisons are sensitive to case and whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from termbook.functions.dates import time_literal
from termbook.functions.text import sql_text
from termbook.settings import Settings


def in_business_unit(name: str | None) -> Column:
    """Match rows in the named business unit; ``None`` matches every unit."""
    return expr("true" if name is None else f"bu_name = {sql_text(name)}")


def is_non_trial() -> Column:
    """Match rows whose trial flag is ``N``, empty or null."""
    return expr("trial_flag IS NULL OR trial_flag IN ('N', '')")


def ends_after(as_of: datetime) -> Column:
    """Match terms that end strictly after ``as_of``, including those not yet started."""
    return col("sub_end") > time_literal(as_of)


def has_status(*statuses: str) -> Column:
    """Match agreements with any of the given statuses."""
    return expr(f"status IN ({', '.join(map(sql_text, statuses))})")


def not_excluded(excluded_codes: Sequence[str]) -> Column:
    """Match products whose code is not in ``excluded_codes``.

    Products with a null or empty code are also filtered out, unless ``excluded_codes`` is empty.
    """
    if not excluded_codes:
        return lit(True)
    return expr(f"product_code NOT IN ('', {', '.join(map(sql_text, excluded_codes))})")


def is_live(settings: Settings) -> Column:
    """Match non-trial agreements that have the configured status and have not yet ended."""
    return has_status(settings.status) & is_non_trial() & ends_after(settings.as_of)


def in_scope(settings: Settings) -> Column:
    """Combine all report filters, for rows with agreement, business unit and product columns."""
    return (
        in_business_unit(settings.business_unit)
        & is_live(settings)
        & not_excluded(settings.excluded_products)
    )
