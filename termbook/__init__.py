"""Subscription, renewal and recurring-revenue reporting on Spark.

Every job is a function ``job(spark, source, ...) -> DataFrame``. ``source`` is anything that
:func:`open_tables` accepts: a Parquet folder, extract files, a database or DataFrames.
"""

from termbook.settings import OPENING_2025, STANDARD_RATES, Rates, Settings
from termbook.sources.tables import Database, Extracts, Frames, Tables, open_tables

__all__ = [
    "OPENING_2025",
    "STANDARD_RATES",
    "Database",
    "Extracts",
    "Frames",
    "Rates",
    "Settings",
    "Tables",
    "open_tables",
]
