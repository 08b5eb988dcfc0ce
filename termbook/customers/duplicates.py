"""Entity resolution: detect duplicate accounts and contacts and merge them into master records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, expr, when

from termbook.functions.text import is_usable_email, normalize_name
from termbook.operators.graph import connected_components, link_by_shared_key
from termbook.operators.joins import join_group_summary
from termbook.operators.spelling import find_single_edit_pairs
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, open_tables
from termbook.workspace import (
    materialize,
    run_concurrently,
    scratch_folder,
    get_shuffle_partitions,
)

# Shorter names produce too many false matches.
MIN_NAME_LENGTH = 6

# Approximate number of right-side accounts per salted join key.
_ACCOUNTS_PER_SLICE = 1000


def audit_duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find account pairs in the same business unit whose names are within edit distance 1.

    Case, spaces and punctuation are ignored. Matching runs on distinct names, and only confirmed
    matches are expanded to accounts. The join is salted so that the pairs for a common name are
    spread across tasks; :func:`customer_master_merge` avoids generating account pairs altogether.
    """
    normalized_accounts, distinct_names = _normalize_account_names(
        open_tables(spark, source)["customer_account"]
    )
    account_names = join_group_summary(
        normalized_accounts, distinct_names, ["block", "text"]
    )
    fuzzy_matches = find_single_edit_pairs(distinct_names).selectExpr(
        "*", "1 AS distance"
    )
    exact_matches = distinct_names.where("accounts > 1").selectExpr(
        "text_id", "text_id AS other_id", "0"
    )
    salt_count_sql = f"ceil(accounts / {_ACCOUNTS_PER_SLICE})"
    salt_counts = distinct_names.selectExpr(
        "text_id AS other_id", f"{salt_count_sql} AS slices"
    )
    replicated_left = (
        fuzzy_matches.union(exact_matches)
        .join(salt_counts, "other_id")
        .join(account_names.selectExpr("text_id", "account_id AS one"), "text_id")
        .selectExpr("*", "explode(sequence(0, slices - 1)) AS slice")
    )
    salted_right = account_names.selectExpr(
        "text_id AS other_id",
        f"pmod(xxhash64(account_id), {salt_count_sql}) AS slice",
        "account_id AS other",
        "block",
    )
    join_keys = ["other_id", "slice"]
    pairs = replicated_left.repartition(
        get_shuffle_partitions(replicated_left), *join_keys
    ).join(salted_right, join_keys)
    return pairs.where("distance = 1 OR one < other").selectExpr(
        "least(one, other) AS account_id",
        "greatest(one, other) AS other_account_id",
        "block AS bu_id",
        "distance",
    )


def with_master_account(tables: Tables) -> DataFrame:
    """Return the accounts with ``master_account_id``, the id of the customer's oldest account.

    Accounts in a business unit are duplicates if their normalized names are equal. A name at edit
    distance 1 from an older one is merged only if both have the same digits and share a code, a
    person or an email address. The older name must itself be a master, so fuzzy matches never chain.
    """
    accounts = tables["customer_account"]
    normalized_accounts, distinct_names = _normalize_account_names(accounts)
    account_names = join_group_summary(
        normalized_accounts, distinct_names, ["block", "text"]
    ).select("account_id", "text_id", "text")
    match_keys = account_names.join(_get_match_keys(tables), "account_id").selectExpr(
        "text_id", r"concat(regexp_replace(text, r'\P{Nd}', ''), '|', clue) AS clue"
    )
    match_keys = materialize(match_keys.distinct())
    candidate_pairs = find_single_edit_pairs(distinct_names).join(match_keys, "text_id")
    fuzzy_matches = candidate_pairs.join(
        match_keys.toDF("other_id", "clue"), ["other_id", "clue"], "semi"
    )
    fuzzy_matches = materialize(fuzzy_matches.select("text_id", "other_id").distinct())
    master_matches = fuzzy_matches.join(
        fuzzy_matches.selectExpr("other_id AS text_id"), "text_id", "anti"
    )
    master_ids = (
        master_matches.groupBy("other_id")
        .agg(F.min("text_id"))
        .toDF("text_id", "master")
    )
    return accounts.join(
        join_group_summary(account_names, master_ids, "text_id"), "account_id", "left"
    ).selectExpr(
        *accounts.columns, "coalesce(master, text_id, account_id) AS master_account_id"
    )


def with_master_contact(contacts: DataFrame) -> DataFrame:
    """Add ``master_contact_id``, the lowest id among the records for the same person.

    Records match on ``person_id``, or on both a usable email address and the normalized name. People
    who share only a name or only a mailbox are not merged.
    """
    last_name = normalize_name("last_name")
    first_name = normalize_name("first_name")
    email_name_key = concat_ws("|", expr("lower(trim(email))"), last_name, first_name)
    match_keys = array(
        expr("string(person_id)"),
        when(is_usable_email("email") & (last_name != ""), email_name_key),
    )
    contact_keys = contacts.select(
        col("contact_id").alias("node"), explode(match_keys).alias("key")
    )
    master_ids = connected_components(link_by_shared_key(contact_keys)).toDF(
        "contact_id", "master"
    )
    return contacts.join(master_ids, "contact_id", "left").selectExpr(
        *contacts.columns, "coalesce(master, contact_id) AS master_contact_id"
    )


def customer_master_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge duplicate accounts and contacts into master records and remap agreements to them.

    Writes to ``output``, in one commit, the merged ``customer_account`` and ``contact`` tables, the
    mappings from old ids to master ids, and ``agreement`` with its foreign keys remapped. A master
    keeps its own values and fills each null from its oldest duplicate that has a value. Orphaned
    foreign keys are left unchanged. Returns each agreement's old and new foreign keys, with the
    master's name and email.
    """
    tables = open_tables(spark, source)
    accounts, contacts = run_concurrently(
        spark,
        lambda: materialize(with_master_account(tables)),
        lambda: materialize(with_master_contact(tables["contact"])),
    )
    master_contacts = _build_master_records(contacts, "contact_id")
    person_map = contacts.where("person_id IS NOT NULL").select(
        "person_id", "master_contact_id"
    )
    person_map = person_map.distinct().join(
        master_contacts.selectExpr(
            "contact_id AS master_contact_id", "person_id AS master_person_id"
        ),
        "master_contact_id",
    )
    account_map = accounts.select("account_id", "master_account_id")
    joined_agreements = join_group_summary(
        join_group_summary(tables["agreement"], account_map, "account_id"),
        person_map,
        "person_id",
    )
    remapped_agreements = joined_agreements.withColumns(
        {
            "former_account_id": col("account_id"),
            "former_person_id": col("person_id"),
            "account_id": coalesce("master_account_id", "account_id"),
            "person_id": coalesce("master_person_id", "person_id"),
        }
    )
    output_tables = {
        "customer_account": _build_master_records(accounts, "account_id"),
        "contact": master_contacts,
        "account_map": account_map,
        "contact_map": contacts.select("contact_id", "master_contact_id"),
        "agreement": remapped_agreements.drop(
            "master_account_id", "master_person_id", "master_contact_id"
        ),
    }
    store = TableStore(spark, output or scratch_folder(spark, "masters"))
    run_concurrently(
        spark, *(partial(store.write, name, df) for name, df in output_tables.items())
    )
    store.commit()
    return (
        store.read("agreement")
        .join(store.read("customer_account"), "account_id", "left")
        .join(store.read("contact"), "person_id", "left")
        .selectExpr(
            "agreement_id",
            "former_account_id AS account_id",
            "account_id AS master_account_id",
            "customer_name AS master_customer_name",
            "former_person_id AS person_id",
            "person_id AS master_person_id",
            "contact_id AS master_contact_id",
            "email AS master_email",
        )
    )


def _normalize_account_names(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accounts with normalized names, and each unit's distinct names keyed by lowest id."""
    normalized_accounts = accounts.select(
        "account_id",
        col("bu_id").alias("block"),
        normalize_name("customer_name").alias("text"),
    ).where(f"block IS NOT NULL AND length(text) >= {MIN_NAME_LENGTH}")
    distinct_names = normalized_accounts.groupBy("block", "text").agg(
        expr("min(account_id) AS text_id"), expr("count(*) AS accounts")
    )
    return normalized_accounts, materialize(distinct_names)


def _get_match_keys(tables: Tables) -> DataFrame:
    """Return each account's code and its agreements' person ids and emails in a ``clue`` column."""
    codes = tables["customer_account"].selectExpr(
        "account_id", "'code ' || customer_code AS clue"
    )
    people = tables["agreement"].select("account_id", "person_id").distinct()
    emails = people.join(tables["contact"].where(is_usable_email("email")), "person_id")
    return (
        codes.union(people.selectExpr("account_id", "'person ' || person_id"))
        .union(emails.selectExpr("account_id", "'email ' || lower(trim(email))"))
        .dropna()
    )


def _build_master_records(df: DataFrame, id_column: str) -> DataFrame:
    master_id_column = f"master_{id_column}"
    first_non_null_exprs = (
        expr(f"min_by({name}, {id_column}) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in df.columns
        if name not in (id_column, master_id_column)
    )
    return (
        df.groupBy(master_id_column)
        .agg(*first_non_null_exprs)
        .withColumnRenamed(master_id_column, id_column)
    )
