"""Publish the subscription reports, open a published bundle, or run any other job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal, InvalidOperation
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termbook.changes.capture import capture_changes
from termbook.customers.erasure import erase_lapsed_contacts
from termbook.jobs import all_jobs
from termbook.reports.publish import publish
from termbook.session import build_session
from termbook.settings import Rates, Settings
from termbook.sinks.bundle import Bundle, BundleFormatError
from termbook.sinks.protection import WrongSecretError
from termbook.sources.lookup import read_lookup
from termbook.sources.schemas import SALES_TABLES, SchemaError
from termbook.sources.snapshot import open_snapshot
from termbook.sources.tables import Database, Extracts, Source


class UsageError(Exception):
    """Raised when arguments are individually valid but incompatible with the job or bundle."""


# Errors reported as a plain message, without a traceback.
_USER_FACING_ERRORS = (
    UsageError,
    SchemaError,
    WrongSecretError,
    BundleFormatError,
    FileNotFoundError,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except _USER_FACING_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _publish(args: argparse.Namespace) -> None:
    secret = _read_secret(args)
    settings = _build_settings(args)
    spark = build_session()
    lookup = read_lookup(spark, args.lookup) if args.lookup else None
    source = _build_source(spark, args)
    format_options = {"display": args.display, "readable": args.readable}
    paths = publish(
        spark, source, args.output, secret, settings, lookup, **format_options
    )
    print(json.dumps(paths, indent=2))


def _diff(args: argparse.Namespace) -> None:
    spark = build_session()
    old, new = (
        Extracts(folder, args.format, text_ids=args.text_ids).read(spark, args.table)
        for folder in (args.old, args.new)
    )
    capture_changes(old, new, old.columns[:1], args.output)


def _erase(args: argparse.Namespace) -> None:
    spark = build_session()
    superseded = erase_lapsed_contacts(
        spark, _build_source(spark, args), args.history, args.cutoff
    )
    print(json.dumps({"superseded_folders": superseded}, indent=2))


def _open_bundle(args: argparse.Namespace) -> None:
    bundle = Bundle(build_session(), args.folder, args.bundle, _read_secret(args))
    if args.sheet not in bundle.sheets:
        raise UsageError(f"{args.bundle} has the sheets {', '.join(bundle.sheets)}")
    _output_result(bundle.read(args.sheet, in_order=True), args)


def _run(args: argparse.Namespace) -> None:
    job = all_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job {args.job!r}; 'termbook jobs' lists them")
    job_params = inspect.signature(job).parameters
    options = _drop_none_values(
        output=args.output, secret=_read_secret(args), settings=_build_settings(args)
    )
    if unsupported := options.keys() - job_params.keys():
        raise UsageError(f"{args.job} takes no {' and no '.join(sorted(unsupported))}")
    if "settings" in job_params:
        options.setdefault("settings", Settings())
    spark = build_session()
    _output_result(job(spark, _build_source(spark, args), **options), args)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.database:
        return Database(**json.loads(Path(args.database).read_text(encoding="utf-8")))
    if args.snapshot:
        return open_snapshot(spark, args.snapshot)
    return Extracts(args.extracts, args.format, text_ids=args.text_ids)


def _build_settings(args: argparse.Namespace) -> Settings | None:
    """Build settings from the command-line arguments, or return ``None`` if none were given."""
    try:
        overrides = _drop_none_values(
            as_of=args.as_of,
            business_unit=args.unit,
            status=args.status,
            excluded_products=args.exclude and tuple(args.exclude),
            rates=args.rates and Rates(dict(args.rates)),
            flag_product=args.flag_product,
            strict=args.strict or None,
        )
        return Settings(**overrides) if overrides else None
    except ValueError as error:
        raise UsageError(error) from error


def _drop_none_values(**values: object) -> dict[str, object]:
    return {name: value for name, value in values.items() if value is not None}


def _read_secret(args: argparse.Namespace) -> str | None:
    """Read the secret from a file, since arguments appear in process lists and shell history."""
    if args.secret_file is None:
        return None
    secret = Path(args.secret_file).read_text(encoding="utf-8").rstrip("\r\n")
    if not secret:
        raise UsageError(f"{args.secret_file} is empty")
    return secret


def _parse_rate(text: str) -> tuple[str, Decimal]:
    currency, _, rate = text.partition("=")
    try:
        return currency, Decimal(rate)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not like GBP=1.28") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparser = subparsers.add_parser(
        "publish", help="publish both reports and the lookup as a bundle"
    )
    subparser.set_defaults(command=_publish)
    _add_run_arguments(subparser)
    subparser.add_argument(
        "--output", required=True, help="folder of the bundles of all dates"
    )
    subparser.add_argument(
        "--lookup", help="headed CSV file (default: the source's lookup_csv table)"
    )
    subparser.add_argument(
        "--display", action="store_true", help="write dates and amounts as text"
    )
    protection = subparser.add_mutually_exclusive_group(required=True)
    protection.add_argument(
        "--secret-file", help="file holding the secret that readers will need"
    )
    protection.add_argument(
        "--unprotected", action="store_true", help="publish plain Parquet"
    )
    protection.add_argument(
        "--readable", action="store_true", help="publish formatted, plain CSV"
    )

    subparser = subparsers.add_parser(
        "open", help="read one sheet of a published bundle"
    )
    subparser.set_defaults(command=_open_bundle)
    subparser.add_argument("folder")
    subparser.add_argument("bundle", help="such as 20250101_agreements")
    subparser.add_argument("sheet", help="such as 'Agreement Level'")
    _add_result_arguments(subparser)

    subparser = subparsers.add_parser("run", help="run one job")
    subparser.set_defaults(command=_run)
    subparser.add_argument("job")
    _add_run_arguments(subparser)
    subparser.add_argument("--output", help="folder for the tables that the job stores")
    _add_result_arguments(subparser)

    subparser = subparsers.add_parser(
        "diff", help="derive a change feed from two extracts of a table"
    )
    subparser.set_defaults(command=_diff)
    subparser.add_argument("table", choices=SALES_TABLES)
    subparser.add_argument("old", help="folder of the earlier extracts")
    subparser.add_argument("new", help="folder of the later extracts")
    _add_extract_arguments(subparser)
    subparser.add_argument(
        "--output", required=True, help="new folder for the changes, as Parquet"
    )

    subparser = subparsers.add_parser(
        "erase", help="erase lapsed contacts from the stored history"
    )
    subparser.set_defaults(command=_erase)
    subparser.add_argument("history", help="the output of report_run_history")
    _add_source_arguments(subparser)
    subparser.add_argument("--cutoff", required=True, type=datetime.fromisoformat)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--extracts", metavar="FOLDER", help="files named <table>.<format>"
    )
    source.add_argument(
        "--snapshot", metavar="FOLDER", help="the output of source_table_scan"
    )
    source.add_argument(
        "--database", metavar="FILE", help="JSON with the JDBC url and options"
    )
    _add_extract_arguments(parser)


def _add_extract_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", default="parquet", help="of the extracts (default: parquet)"
    )
    parser.add_argument(
        "--text-ids", action="store_true", help="the extracts' row ids are text"
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    _add_source_arguments(parser)
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time (default: now)"
    )
    parser.add_argument("--unit", help=f"(default: {Settings.business_unit})")
    parser.add_argument("--status", help=f"(default: {Settings.status})")
    parser.add_argument("--exclude", nargs="+", metavar="CODE", help="product codes")
    parser.add_argument(
        "--rates",
        nargs="+",
        type=_parse_rate,
        metavar="CODE=USD",
        help="exchange rates",
    )
    parser.add_argument(
        "--flag-product", metavar="CODE", help="mark agreements that hold it"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a term of zero months"
    )


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--secret-file", help="file holding the secret")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there, not to the screen"
    )
