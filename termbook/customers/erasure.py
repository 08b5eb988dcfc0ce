"""Erase the personal data (PII) of contacts whose agreements have all ended."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from termbook.operators.joins import join_group_summary
from termbook.reports.exports import BY_RUN_DATE, HISTORY_TABLE
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import run_concurrently

_log = logging.getLogger(__name__)

_PII_COLUMNS = ("last_name", "first_name", "job_title", "email", "phone")
_REPORT_PII_COLUMNS = {
    name: f"contact_{name}" for name in _PII_COLUMNS if name != "job_title"
}


def erase_lapsed_contacts(
    spark: SparkSession, source: Source, history: str, cutoff: datetime
) -> list[str]:
    """Erase lapsed contacts' PII from the contact table and every run in the ``history`` folder.

    A contact has lapsed if they have agreements and all of them end before ``cutoff``; employees in
    a sales position are exempt. Report rows have no contact id, so a row is redacted if its contact
    details match an erased contact and no retained one. All other data is unchanged.

    The redacted runs, the redacted ``contact`` table and the ids in ``erased_contacts`` are written
    to ``history`` in one commit. No PII is written to scratch space, and the source is not modified.
    Returns the superseded folders: the erasure is complete once a retention job has removed them.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, history)
    lapsed_ids = _find_lapsed_contacts(tables, cutoff)
    store.write("erased_contacts", lapsed_ids)
    erase_flags = store.read("erased_contacts").withColumn("erase", lit(True))

    flagged_contacts = (
        tables["contact"]
        .join(erase_flags, "contact_id", "left")
        .withColumnsRenamed(_REPORT_PII_COLUMNS)
    )
    report_columns = list(_REPORT_PII_COLUMNS.values())
    pii_to_erase = (
        flagged_contacts.groupBy(*report_columns)
        .agg(expr("count(erase) = count(*) AS erase"))
        .where("erase")
    )
    redacted_runs = _redact_columns(
        join_group_summary(store.read(HISTORY_TABLE), pii_to_erase, report_columns),
        *report_columns,
    )
    redacted_contacts = _redact_columns(
        tables.raw("contact").join(erase_flags, "contact_id", "left"), *_PII_COLUMNS
    )
    run_concurrently(
        spark,
        lambda: store.write(HISTORY_TABLE, redacted_runs, shard_by=BY_RUN_DATE),
        lambda: store.write("contact", redacted_contacts),
    )
    store.commit()
    superseded = store.unused_folders()
    _log.warning("erased details remain in these superseded folders: %s", superseded)
    return superseded


def _find_lapsed_contacts(tables: Tables, cutoff: datetime) -> DataFrame:
    has_ended = f"coalesce(sub_end < TIMESTAMP_NTZ '{cutoff}', false)"
    agreements_by_person = (
        tables["agreement"].where("person_id IS NOT NULL").groupBy("person_id")
    )
    lapsed_people = agreements_by_person.agg(
        expr(f"every({has_ended}) AS lapsed")
    ).where("lapsed")
    employees = (
        tables["sales_position"].selectExpr("employee_id AS contact_id").distinct()
    )
    lapsed_ids = join_group_summary(
        tables["contact"], lapsed_people, "person_id", "semi"
    ).select("contact_id")
    return lapsed_ids.join(employees, "contact_id", "anti")


def _redact_columns(df: DataFrame, *columns: str) -> DataFrame:
    redaction_exprs = {name: expr(f"IF(erase, NULL, {name})") for name in columns}
    return df.withColumns(redaction_exprs).drop("erase")
