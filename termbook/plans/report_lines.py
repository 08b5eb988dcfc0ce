"""Base dataset for both reports: live agreements joined to order lines and renewal quotes.

Inner joins drop agreements with no account, business unit, position, owner, contact, order or
eligible line. Rows are not deduplicated: an order line appears once per contact row, renewal quote
and matching quote line, and the reports count every occurrence. The ``audits`` package measures
the dropped rows and the fan-out; :mod:`termbook.plans.book` values agreements without either.

Consecutive joins of the large tables never share a join key, so each has its own shuffles and
adaptive query execution can split a skewed account, order or product in any of them. The two left
joins, to quotes and quote lines, handle skew by salting their hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termbook.functions.dates import term_months
from termbook.functions.money import line_value
from termbook.functions.scope import in_business_unit, is_live, not_excluded
from termbook.operators.bloom import apply_bloom_filter
from termbook.operators.joins import join_group_summary, salted_left_join
from termbook.settings import Settings
from termbook.sources.tables import Tables

# These keys fully determine an agreement's lines.
_JOIN_KEYS = ["account_id", "order_id", "origin_quote_id"]


def with_account(agreements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each agreement to its customer account."""
    return agreements.join(accounts, "account_id")


def with_business_unit(accounts: DataFrame, business_units: DataFrame) -> DataFrame:
    """Join each account to its business unit."""
    return accounts.join(business_units, "bu_id")


def with_position(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each account to its sales position to add ``owner_id``."""
    return accounts.join(
        positions.withColumnRenamed("employee_id", "owner_id"), "position_id"
    )


def with_owner(
    accounts: DataFrame, contacts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the name and job title of the employee in each account's sales position."""
    owners = contacts.selectExpr(
        "contact_id AS owner_id",
        "last_name AS owner_last_name",
        "first_name AS owner_first_name",
        "job_title AS owner_job_title",
    )
    return accounts.join(owners, "owner_id", how)


def with_contact(agreements: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join each agreement to every contact row matching its ``person_id``."""
    contact_details = contacts.selectExpr(
        "person_id",
        "contact_id",
        "last_name AS contact_last_name",
        "first_name AS contact_first_name",
        "email AS contact_email",
        "phone AS contact_phone",
    )
    return agreements.join(contact_details, "person_id")


def with_order(agreements: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each agreement to its sales order."""
    return agreements.join(orders, "order_id")


def with_order_items(agreements: DataFrame, order_items: DataFrame) -> DataFrame:
    """Join each agreement to its order lines, including each line's ``line_value``."""
    order_lines = order_items.select(
        "order_id", "order_item_id", "product_id", line_value().alias("line_value")
    )
    return agreements.join(order_lines, "order_id")


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join each line to its product."""
    return lines.join(products, "product_id")


def with_renewal_quotes(agreements: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join each agreement to all of its renewal quotes."""
    return salted_left_join(agreements, quotes, ["origin_quote_id"], "quote_id")


def with_renewal_items(order_lines: DataFrame, quote_items: DataFrame) -> DataFrame:
    """Left join each order line to its renewal quote's lines for the same product."""
    quote_lines = quote_items.select(
        "quote_id", "product_id", "quote_item_id", line_value().alias("renewal_value")
    )
    return salted_left_join(
        order_lines, quote_lines, ["quote_id", "product_id"], "quote_item_id"
    )


def with_terms(df: DataFrame) -> DataFrame:
    """Add the lengths in months of the agreement term and the quoted renewal term."""
    return df.withColumns(
        {
            "term_months": term_months("sub_start", "sub_end"),
            "renewal_months": term_months("renewal_start", "renewal_end"),
        }
    )


def eligible_products(tables: Tables, settings: Settings) -> DataFrame:
    """Return the products not excluded by ``settings.excluded_products``."""
    return tables.where("product", not_excluded(settings.excluded_products))


def prune_to_report_scope(tables: Tables, settings: Settings) -> Tables:
    """Prune most rows unrelated to live agreements in the selected business unit.

    This avoids shuffling the orders and quotes of past terms without changing the reports.
    """
    _, accounts = _filter_to_scope(tables, settings)
    live = tables.raw("agreement").where(is_live(settings))
    agreements = apply_bloom_filter(live, account_id=accounts.select("account_id"))
    return prune_to_agreements(agreements, tables)


def prune_to_agreements(agreements: DataFrame, tables: Tables) -> Tables:
    """Restrict ``tables`` to ``agreements``, pruning the large tables with Bloom filters.

    A few unrelated rows may remain as false positives.
    """
    order_ids = agreements.select("order_id")
    origin_ids = agreements.select("origin_quote_id")
    person_ids = agreements.select("person_id")
    owner_ids = tables["sales_position"].select("employee_id")
    quotes = apply_bloom_filter(tables.raw("sales_quote"), origin_quote_id=origin_ids)
    return tables.replacing(
        agreement=agreements,
        contact=apply_bloom_filter(
            tables.raw("contact"), person_id=person_ids, contact_id=owner_ids
        ),
        sales_order=apply_bloom_filter(tables.raw("sales_order"), order_id=order_ids),
        order_item=apply_bloom_filter(tables.raw("order_item"), order_id=order_ids),
        sales_quote=quotes,
        quote_item=apply_bloom_filter(
            tables.raw("quote_item"), quote_id=quotes.select("quote_id")
        ),
    )


def agreement_lines(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per live agreement, contact row, eligible order line, quote and quote line.

    Order lines and renewal quote lines are joined with only IDs and amounts; names and addresses
    are added afterwards.
    """
    agreements, accounts = _filter_to_scope(tables, settings)
    lines = _build_base_lines(agreements, accounts, tables, settings).drop(
        "order_id", "origin_quote_id"
    )
    enriched = _build_agreement_headers(agreements, accounts, tables).join(
        lines, "agreement_id"
    )
    return with_product(with_terms(enriched), eligible_products(tables, settings))


def agreement_totals(tables: Tables, settings: Settings) -> DataFrame:
    """Sum the values of :func:`agreement_lines` per agreement, contact row and renewal period.

    Names and addresses are joined after aggregation to keep them out of line-level shuffles.
    """
    agreements, accounts = _filter_to_scope(tables, settings)
    totals = (
        _build_base_lines(agreements, accounts, tables, settings)
        .groupBy("agreement_id", "renewal_start", "renewal_end")
        .agg(
            expr("sum(line_value) AS line_value"),
            expr("sum(renewal_value) AS renewal_value"),
        )
    )
    return _build_agreement_headers(agreements, accounts, tables).join(
        totals, "agreement_id"
    )


def line_sums(tables: Tables, settings: Settings) -> DataFrame:
    """Sum the line values of live agreements per account, order, origin quote and renewal period.

    The sums are valid for any agreement with the same three join keys, even if its other
    attributes change.
    """
    agreements, accounts = _filter_to_scope(tables, settings)
    # agreement_id is only a pass-through label here, so reuse it to carry account_id.
    keys = (
        agreements.select(_JOIN_KEYS)
        .distinct()
        .withColumn("agreement_id", col("account_id"))
    )
    return (
        _build_base_lines(keys, accounts, tables, settings)
        .withColumnRenamed("agreement_id", "account_id")
        .groupBy(*_JOIN_KEYS, "renewal_start", "renewal_end")
        .agg(
            expr("sum(line_value) AS line_value"),
            expr("sum(renewal_value) AS renewal_value"),
        )
    )


def totals_from_sums(tables: Tables, sums: DataFrame, settings: Settings) -> DataFrame:
    """Build :func:`agreement_totals` from :func:`line_sums` covering the agreements' join keys."""
    agreements, accounts = _filter_to_scope(tables, settings)
    totals = join_group_summary(
        agreements.select("agreement_id", *_JOIN_KEYS), sums, _JOIN_KEYS, "inner"
    ).drop(*_JOIN_KEYS)
    return _build_agreement_headers(agreements, accounts, tables).join(
        totals, "agreement_id"
    )


def reported_agreements(tables: Tables, settings: Settings) -> DataFrame:
    """Return the distinct agreement, order and origin quote IDs in :func:`agreement_lines`."""
    id_cols = ("agreement_id", "order_id", "origin_quote_id")
    headers = (
        _build_agreement_headers(*_filter_to_scope(tables, settings), tables)
        .select(*id_cols)
        .distinct()
    )
    order_items = with_product(
        tables["order_item"], eligible_products(tables, settings)
    )
    return join_group_summary(
        headers, order_items.select("order_id").distinct(), "order_id", "semi"
    )


def with_product_flag(
    lines: DataFrame, tables: Tables, settings: Settings, product_code: str
) -> DataFrame:
    """Add ``has_product``: ``Y`` if the agreement has an eligible line for ``product_code``."""
    products = eligible_products(tables, settings).where(
        col("product_code") == product_code
    )
    orders = with_product(tables["order_item"], products).select("order_id").distinct()
    flagged = join_group_summary(
        lines, orders.selectExpr("order_id", "'Y' AS has_product"), "order_id"
    )
    return flagged.withColumn("has_product", expr("coalesce(has_product, 'N')"))


def _filter_to_scope(tables: Tables, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Return all live agreements, and the accounts in the selected business unit."""
    business_units = tables.where(
        "business_unit", in_business_unit(settings.business_unit)
    )
    accounts = with_business_unit(tables["customer_account"], business_units)
    return tables.where("agreement", is_live(settings)), accounts


def _build_agreement_headers(
    agreements: DataFrame, accounts: DataFrame, tables: Tables
) -> DataFrame:
    account_owners = with_owner(
        with_position(accounts, tables["sales_position"]), tables["contact"]
    )
    headers = with_order(
        with_account(agreements, account_owners), tables["sales_order"]
    )
    return with_contact(headers, tables["contact"])


def _build_base_lines(
    agreements: DataFrame, accounts: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Join agreements to their order lines and renewal quote lines.

    Both line tables are first filtered to eligible products to keep the largest join small.
    """
    product_ids = eligible_products(tables, settings).select("product_id")
    order_items, quote_items = (
        with_product(tables[name], product_ids) for name in ("order_item", "quote_item")
    )
    keys = with_account(agreements, accounts).select(
        "agreement_id", "order_id", "origin_quote_id"
    )
    lines = with_order_items(
        with_renewal_quotes(keys, tables["sales_quote"]), order_items
    )
    return with_renewal_items(lines, quote_items)
