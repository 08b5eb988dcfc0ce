"""Ad hoc SQL against the source tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from termbook.sources.schemas import SCHEMAS
from termbook.sources.tables import Database, Source, open_tables

AGREEMENTS_BY_UNIT = """
    SELECT u.bu_name, g.status, g.currency,
           COUNT(*) AS agreement_count,
           SUM(g.total_value) AS total_value,
           MAX(g.sub_end) AS last_end
    FROM agreement g
    JOIN customer_account a ON a.account_id = g.account_id
    JOIN business_unit u ON u.bu_id = a.bu_id
    GROUP BY u.bu_name, g.status, g.currency
"""


def source_sql_query(
    spark: SparkSession,
    source: Source,
    sql: str = AGREEMENTS_BY_UNIT,
    split_column: str | None = None,
) -> DataFrame:
    """Run a SQL query against the source; by default, agreements per unit, status and currency.

    For a database source the query is pushed down, and large results are read in parallel by
    range-partitioning on ``split_column``. For other sources Spark runs the query with the tables
    bound as CTEs, so the session's existing views are unaffected.
    """
    sql = sql.strip().removesuffix(";")
    if isinstance(source, Database):
        return source.query(spark, sql, split_column)
    tables = open_tables(spark, source)
    referenced_tables = {
        name: tables[name]
        for name in SCHEMAS
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE)
    }
    if not referenced_tables:
        return spark.sql(sql)
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({escaped_sql}\n)", **referenced_tables)
