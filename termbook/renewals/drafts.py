"""Generate draft renewal quotes for unquoted agreements."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.money import annualize
from termbook.operators.ordering import (
    in_blocks,
    with_group_start,
    with_global_row_number,
)
from termbook.plans.book import eligible_lines
from termbook.plans.renewals import unquoted_renewals
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.schemas import SCHEMAS
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import scratch_folder

_ID_COLUMNS = {
    "agreement": "origin_quote_id",
    "sales_quote": "quote_id, origin_quote_id",
    "quote_item": "quote_item_id, quote_id",
}

# Size of the range reserved for new IDs, larger than any run needs.
_ID_RANGE = 2**40


def renewal_quote_drafts(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
    months_ahead: int = 6,
    uplift: Decimal = Decimal("0.03"),
) -> DataFrame:
    """Draft a priced 12-month quote for each unquoted agreement ending within ``months_ahead``.

    A draft copies the eligible order lines at their annualized value times ``1 + uplift``. The
    agreement must have an origin quote, a positive term and at least one line. Agreements are
    deduplicated by origin quote, keeping the latest revision.

    Writes ``sales_quote`` and ``quote_item`` tables to ``output`` with unused IDs, so they can be
    appended to the source. Returns one row per draft line.
    """
    tables = open_tables(spark, source)
    due_agreements = unquoted_renewals(tables, settings, months_ahead).where(
        "origin_quote_id IS NOT NULL AND term_months > 0 AND line_count > 0"
    )
    latest = expr(
        "max(struct(revision, agreement_id, order_id, end_date, term_months)) AS last"
    )
    deduped = (
        due_agreements.groupBy("origin_quote_id")
        .agg(latest)
        .select("origin_quote_id", "last.*")
    )
    priced_lines = deduped.join(
        eligible_lines(tables, settings), "order_id"
    ).withColumn("price", annualize("line_value", "term_months", f"{1 + uplift:f}"))
    lines = priced_lines.selectExpr(
        "agreement_id",
        "order_item_id",
        "origin_quote_id",
        "CAST(end_date + 1 AS TIMESTAMP_NTZ) AS renewal_start",
        "CAST(add_months(end_date + 1, 12) - 1 AS TIMESTAMP_NTZ) AS renewal_end",
        "product_id",
        "quantity",
        "CAST(price AS DECIMAL(18,4)) AS extended_price",
    )
    numbered = with_global_row_number(
        in_blocks(lines, "agreement_id", "order_item_id"), "place"
    )
    id_offset = _find_id_offset(tables)
    drafts = with_group_start(numbered, "place", ["agreement_id"], "first").selectExpr(
        *lines.columns,
        f"{id_offset}L + 2 * first - 1 AS quote_id",
        f"{id_offset}L + 2 * place AS quote_item_id",
        f"TIMESTAMP_NTZ '{settings.as_of}' AS created_at",
        "CAST(NULL AS DECIMAL(18,4)) AS unit_price",
        "place = first AS leads",
    )
    store = TableStore(spark, output or scratch_folder(spark, "drafts"))
    for table, df in (("sales_quote", drafts.where("leads")), ("quote_item", drafts)):
        store.write(table, df.select(SCHEMAS[table].names))
    store.commit()
    return drafts.select(
        *lines.columns[:2], "quote_id", "quote_item_id", *lines.columns[2:]
    )


def _find_id_offset(tables: Tables) -> int:
    id_dfs = (
        tables[table].selectExpr(f"explode(array({columns})) AS id")
        for table, columns in _ID_COLUMNS.items()
    )
    bounds = reduce(DataFrame.union, id_dfs).selectExpr(
        "least(min(id), 0)", "greatest(max(id), 0)"
    )
    min_id, max_id = bounds.first()
    return max_id if max_id < 2**63 - _ID_RANGE else min_id - _ID_RANGE
