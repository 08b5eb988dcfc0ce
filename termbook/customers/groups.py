"""Cluster accounts into buying groups based on shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termbook.functions.money import total_or_zero
from termbook.operators.graph import connected_components, link_by_shared_key
from termbook.operators.joins import join_group_summary
from termbook.plans.book import live_valued_agreements
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, open_tables


def account_groups(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Return each account's buying group, with the group's size and live recurring revenue.

    Two accounts are linked if their agreements share a ``person_id``. Each group is a connected
    component, identified by its lowest ``account_id``.
    """
    tables = open_tables(spark, source)
    accounts = tables["customer_account"].select("account_id")
    agreements = tables["agreement"].join(accounts, "account_id", "semi")
    edges = link_by_shared_key(
        agreements.selectExpr("account_id AS node", "person_id AS key")
    )
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    members = accounts.join(components, "account_id", "left").selectExpr(
        "account_id", "coalesce(component, account_id) AS group_id"
    )
    revenue = live_valued_agreements(tables, settings).groupBy("account_id")
    revenue = revenue.agg(expr("sum(annualized_usd) AS revenue"))
    groups = members.join(revenue, "account_id", "left").groupBy("group_id")
    groups = groups.agg(
        expr("count(*) AS group_size"), total_or_zero("revenue").alias("group_usd")
    )
    return join_group_summary(members, groups, "group_id")
