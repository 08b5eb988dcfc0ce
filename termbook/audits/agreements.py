"""Agreement audits: invalid values, mismatched totals, stale revisions, overlaps and contacts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from termbook.functions.dates import term_months
from termbook.functions.money import line_value
from termbook.functions.scope import has_status
from termbook.functions.text import is_usable_email, sql_text
from termbook.operators.joins import join_group_summary
from termbook.plans.book import (
    HAS_VALID_TERM,
    booked_agreements,
    get_order_lines,
    live_agreements,
)
from termbook.settings import OPENING_2025, Settings
from termbook.sinks.store import TableStore
from termbook.sources.tables import Source, open_tables
from termbook.workspace import scratch_folder


def with_failed_rules(agreements: DataFrame, settings: Settings) -> DataFrame:
    """Add ``failed_rules``, the names of the validation rules that each agreement fails."""
    currencies = ", ".join(map(sql_text, ["USD", *settings.rates.per_currency]))
    error_sql = (
        "raise_error(concat('agreement ', agreement_id, ' has a term of zero months'))"
    )
    rules = {
        "missing_key": "agreement_num IS NULL OR revision IS NULL",
        "missing_date": "sub_start IS NULL OR sub_end IS NULL",
        "zero_term": (
            f"IF(months = 0, {error_sql}, false)" if settings.strict else "months = 0"
        ),
        "negative_term": "months < 0",
        "missing_total": "total_value IS NULL",
        "unknown_currency": f"currency IS NULL OR currency NOT IN ({currencies})",
        "bad_trial_flag": "trial_flag NOT IN ('Y', 'N')",
    }
    with_months = agreements.withColumn("months", term_months("sub_start", "sub_end"))
    return with_months.selectExpr(
        *agreements.columns, f"{_matching_condition_names_sql(rules)} AS failed_rules"
    )


def _matching_condition_names_sql(conditions: Mapping[str, str]) -> str:
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({names}))"


def validate_agreements(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    output: str | None = None,
) -> DataFrame:
    """Quarantine invalid agreements and return one row per agreement and failed rule.

    All agreements are written with all their columns, in a single pass, to the ``passed`` or
    ``quarantined`` partition of a table in ``output``. With ``settings.strict``, a zero-month term
    fails the job and nothing is committed.
    """
    validated = with_failed_rules(open_tables(spark, source)["agreement"], settings)
    verdict_sql = "IF(size(failed_rules) = 0, 'passed', 'quarantined') AS verdict"
    store = TableStore(spark, output or scratch_folder(spark, "validation"))
    store.write(
        "agreement", validated.selectExpr("*", verdict_sql), partition_by=["verdict"]
    )
    store.commit()
    quarantined = store.read("agreement").where("verdict = 'quarantined'")
    return quarantined.selectExpr(
        "agreement_id", "explode(failed_rules) AS failed_rule"
    )


def audit_total_value(spark: SparkSession, source: Source) -> DataFrame:
    """Find agreements whose manually entered total does not match the sum of their order lines.

    A mismatch is a difference of more than one cent, or a null on exactly one side.
    """
    tables = open_tables(spark, source)
    lines = (
        tables["order_item"]
        .where("order_id IS NOT NULL")
        .withColumn("value", line_value())
    )
    order_totals = lines.groupBy("order_id").agg(
        expr("CAST(sum(value) AS DECIMAL(18,4)) AS lines_total"),
        expr("count(*) AS lines"),
        expr("count(value) AS priced"),
    )
    compared = join_group_summary(
        tables["agreement"], order_totals, "order_id"
    ).selectExpr(
        "agreement_id",
        "total_value",
        "lines_total",
        "CAST(total_value - lines_total AS DECIMAL(18,4)) AS difference",
        "coalesce(lines, 0) AS line_count",
        "coalesce(lines - priced, 0) AS unpriced_lines",
    )
    return compared.where(
        "abs(difference) > 0.01 OR isnull(total_value) != isnull(lines_total)"
    )


def audit_stale_revisions(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Find active agreements whose number has a newer revision or a later duplicate."""
    tables = open_tables(spark, source)
    by_number = tables.where("agreement", "agreement_num != ''").groupBy(
        "agreement_num"
    )
    latest_revisions = by_number.agg(
        expr("max(struct(revision, agreement_id)) AS newest"),
        expr("count(*) AS entries"),
    ).where("entries > 1")
    active = tables.where("agreement", has_status(settings.status))
    with_latest = join_group_summary(active, latest_revisions, "agreement_num", "inner")
    return with_latest.where("agreement_id != newest.agreement_id").selectExpr(
        "agreement_id",
        "agreement_num",
        "revision",
        "newest.agreement_id AS newest_id",
        "newest.revision AS newest_revision",
        "IF(revision <=> newest.revision, 'entered_twice', 'older_revision') AS finding",
    )


def audit_overlapping_cover(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Find agreements whose terms overlap for the same account and product.

    Uses a sweep line to avoid a pairwise self-join. Each account and product gets a timeline with
    one row per day on which coverage starts or stops, holding running counts of terms started,
    terms ended and overlapping days. An agreement's overlap metrics are the differences between
    its start and stop rows on that timeline.
    """
    tables = open_tables(spark, source)
    terms = booked_agreements(tables, settings).where(
        f"account_id IS NOT NULL AND {HAS_VALID_TERM}"
    )
    intervals = get_order_lines(terms, tables, settings).selectExpr(
        "agreement_id",
        "product_id",
        "account_id",
        "unix_date(start_date) AS start",
        "unix_date(end_date) + 1 AS stop",
    )
    endpoints = intervals.distinct().selectExpr(
        "agreement_id",
        "product_id",
        "account_id",
        "posexplode(array(start, stop)) AS (stops, day)",
    )
    timeline_keys = ["account_id", "product_id", "day"]
    endpoint_counts = endpoints.groupBy(*timeline_keys).agg(
        expr("sum(1 - stops) AS starting"), expr("sum(stops) AS stopping")
    )
    window_sql = "OVER (PARTITION BY account_id, product_id ORDER BY day)"
    timeline = (
        endpoint_counts.selectExpr(
            *timeline_keys,
            f"sum(starting) {window_sql} - starting AS begun_before",
            f"sum(stopping) {window_sql} AS ended",
            f"sum(stopping) {window_sql} - stopping AS ended_before",
            f"day - lag(day) {window_sql} AS days_passed",
        )
        .selectExpr(
            "*", "IF(begun_before - ended_before > 1, days_passed, 0) AS doubled"
        )
        .selectExpr(
            *timeline_keys,
            "begun_before",
            "ended",
            f"sum(doubled) {window_sql} AS doubled_before",
            "sum(doubled) OVER (PARTITION BY account_id, product_id) AS doubled_ever",
        )
        .where("doubled_ever > 0")
    )
    overlaps = join_group_summary(endpoints, timeline, timeline_keys, "inner").groupBy(
        "agreement_id", "product_id", "account_id"
    )
    return overlaps.agg(
        expr("sum(IF(stops = 1, begun_before, -ended)) - 1 AS overlap_count"),
        expr(
            "int(sum(IF(stops = 1, doubled_before, -doubled_before))) AS overlap_days"
        ),
    ).where("overlap_count > 0")


def audit_unreachable_contacts(
    spark: SparkSession, source: Source, settings: Settings = OPENING_2025
) -> DataFrame:
    """Find live agreements with no usable email address for renewal notices, with the reason."""
    tables = open_tables(spark, source)
    contacts = tables["contact"].where("person_id IS NOT NULL").groupBy("person_id")
    contacts = contacts.agg(
        expr("count_if(trim(email) != '') AS emails"),
        count_if(is_usable_email("email")).alias("usable"),
    )
    agreements = join_group_summary(
        live_agreements(tables, settings), contacts, "person_id"
    )
    return agreements.where("coalesce(usable, 0) = 0").selectExpr(
        "agreement_id",
        "account_id",
        "end_date",
        """CASE WHEN emails IS NULL THEN 'no_contact'
                WHEN emails = 0 THEN 'no_email'
                ELSE 'bad_email' END AS finding""",
    )
