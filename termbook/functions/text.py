"""String helpers for keys, name normalization, email validation and display formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace


def sql_text(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaping quotes and variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def agreement_key(number: str = "agreement_num", revision: str = "revision") -> Column:
    """Build the ``number:revision`` key. Null parts become empty strings and the colon is kept."""
    return expr(
        f"concat(coalesce({number}, ''), ':', coalesce(CAST({revision} AS STRING), ''))"
    )


def normalize_name(name: str) -> Column:
    """Lowercase ``name`` and keep only Unicode letters and decimal digits."""
    # Replace capital sigma first, since lower() maps it to a different character at a word's end.
    return regexp_replace(
        expr(f"lower(replace({name}, 'Σ', 'σ'))"), r"[^\p{L}\p{Nd}]+", ""
    )


def is_usable_email(email: str) -> Column:
    """Check that the trimmed email has no spaces, one ``@``, a local part and a dotted domain."""
    return expr(f"trim({email})").rlike(r"\A[^@ ]++@(?=[^@ ]++\z)[^@ ]+\.[^@ ]")


def format_date(timestamp: str) -> Column:
    """Format ``timestamp`` as ``dd-MMM-yy``, for example ``05-Mar-24``."""
    date_sql = f"date({timestamp})"
    return expr(
        f"concat(lpad(string(day({date_sql})), 2, '0'), '-', monthname({date_sql}), '-',"
        f" lpad(string(pmod(year({date_sql}), 100)), 2, '0'))"
    )


def format_amount(amount: str) -> Column:
    """Format ``amount`` in whole units with thousands separators, or as a dash if exactly zero.

    The amount is rounded first because ``format_number`` alone would use half-even rounding.
    """
    return expr(f"IF({amount} = 0, '-', format_number(round({amount}, 0), 0))")
