"""Command-line interface. Commands exit with status 1 on invalid input or a failed data quality gate."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from balcao.analytics import queries as analytics_queries
from balcao.incremental import queries as incremental_queries
from balcao.incremental.job import apply_feeds
from balcao.incremental.reload import Reload
from balcao.incremental.restatement import (
    LABEL_COLUMNS,
    count_label_transitions,
    restate,
)
from balcao.models import queries as model_queries
from balcao.plans import queries as plan_queries
from balcao.plans import refresh, summary
from balcao.plans.views import ExportViews, open_tables, get_published_policy
from balcao.policy import EXPORT_DATE, Policy
from balcao.quality import checks, drift
from balcao.quality import queries as quality_queries
from balcao.reports import queries as report_queries
from balcao.reports.filters import NO_FILTERS, FilterError, Filters
from balcao.reports.questions import answer_question
from balcao.reports.wording import QuestionError
from balcao.session import STREAM_SETTINGS, session_builder
from balcao.sources.exports import EXPORT_PREFIX, SourceError
from balcao.storage.namespace import Namespace
from balcao.storage.table import MissingTableError
from balcao.streaming import alerts, delays, hourly, ingest, promotions, quotes
from balcao.streaming import queries as stream_queries
from balcao.tables import specs

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        report_queries,
        quality_queries,
        analytics_queries,
        incremental_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAM_JOBS = {
    job.name: job
    for job in (
        ingest.BronzeIngest,
        ingest.SilverSales,
        hourly.HourlySales,
        alerts.QualityAlerts,
        delays.FeedDelays,
        promotions.VipPromotions,
        quotes.PricePosition,
        quotes.FlashQuoteSales,
    )
}
TABLES = {spec.name: spec for spec in refresh.TABLE_DEPENDENCIES}
REPORT_ROWS = 200


class UsageError(Exception):
    """Raised when a command receives invalid arguments."""


EXPECTED_ERRORS = (
    checks.QualityError,
    FilterError,
    MissingTableError,
    QuestionError,
    refresh.ResumeError,
    SourceError,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("balcao").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except EXPECTED_ERRORS as error:
        print(f"balcao: {error}", file=sys.stderr)
        return 1
    return 0


def _namespace(spark: SparkSession, args: argparse.Namespace) -> Namespace:
    return Namespace.named(spark, args.namespace, args.warehouse)


def _show(df: DataFrame, limit: int = REPORT_ROWS) -> None:
    df.show(limit, truncate=False)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args.rows)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four exports into the bronze tables."""
    namespace = _namespace(spark, args)
    refresh.Refresh(namespace, args.source).run(specs.BRONZE.values())
    _show(summary.summarise_tables(namespace, specs.BRONZE.values()).drop("revenue"))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the exports."""
    _run_load(refresh.Refresh, spark, args, Policy())


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the next exports into the published tables and log every change."""
    _run_load(Reload, spark, args, get_published_policy(_namespace(spark, args)))


def _run_load(
    job_cls: type[refresh.Refresh],
    spark: SparkSession,
    args: argparse.Namespace,
    base_policy: Policy,
) -> None:
    targets = (
        [TABLES[name] for name in args.only] if args.only else refresh.PUBLISHED_TABLES
    )
    options = {
        name: getattr(args, name) for name in ("strict", "resume", "prefix", "taken_at")
    }
    outcomes = job_cls(
        _namespace(spark, args),
        args.source,
        _build_policy(args, base_policy),
        **options,
    ).run(targets)
    _show(summary.build_outcome_report(spark, outcomes))
    refresh.require_published(outcomes)
    if args.check:
        _check(spark, args)


def _build_policy(args: argparse.Namespace, base_policy: Policy) -> Policy:
    overrides = {field.name: getattr(args, field.name) for field in fields(Policy)}
    try:
        return replace(
            base_policy,
            **{name: value for name, value in overrides.items() if value is not None},
        )
    except ValueError as error:
        raise UsageError(str(error)) from error


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update business thresholds, restate the dependent tables and show label transition counts."""
    namespace = _namespace(spark, args)
    snapshots = {spec: namespace.read(spec) for spec in LABEL_COLUMNS}
    restate(namespace, _build_policy(args, get_published_policy(namespace)))
    _show(
        count_label_transitions(namespace, snapshots)
        .drop("comment")
        .orderBy("table_name", "column_name", "old_value")
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a load's metrics and show drift alerts relative to the previously recorded load."""
    namespace = _namespace(spark, args)
    exports = ExportViews(
        spark, args.source, get_published_policy(namespace), args.prefix
    )
    if (
        drift.record_load(
            namespace, args.name or f"{args.source}/{args.prefix}", exports
        )
        > 1
    ):
        _show(
            drift.build_drift_report(
                namespace, args.max_rate_change, args.max_relative_change
            ).filter("alert")
        )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the 18 quality checks on the published tables. The report is saved and printed even if checks fail."""
    namespace = _namespace(spark, args)
    report_df = checks.run_checks(namespace, get_published_policy(namespace))
    _show(report_df.orderBy("status", "check_id"))
    checks.require_passed(report_df)


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the published tables, their recorded rule counts and the data dictionary of the marts."""
    namespace = _namespace(spark, args)
    _show(summary.summarise_tables(namespace))
    _show(summary.read_rule_counts(namespace))
    _show(checks.column_catalog(namespace))


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders of superseded table versions, for a retention job to expire."""
    for folder in _namespace(spark, args).unused_folders(args.keep):
        print(folder)


def _apply_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of change feeds into the published tables and print the check results."""
    _show(
        apply_feeds(_namespace(spark, args), args.feeds).orderBy("status", "check_id")
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a landing folder."""
    namespace = _namespace(spark, args)
    for name, value in STREAM_SETTINGS.items():
        spark.conf.set(name, spark.sparkContext.getConf().get(name, value))
    job = STREAM_JOBS[args.job](namespace, open_tables(spark, namespace.location))
    job.start(args.landing, every=args.every, max_files=args.max_files).wait()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the exports in --source if given, otherwise on the published --namespace."""
    if not (args.source or args.namespace):
        raise UsageError("give --source, --namespace or both")
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    filters = Filters(
        **{
            field.name: getattr(args, field.name) or field.default
            for field in fields(Filters)
        }
    )
    cli_options = {
        "filters": filters if filters != NO_FILTERS else None,
        "as_of": args.as_of,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported_options := options.keys() - query_params.keys():
        raise UsageError(
            f"{args.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    if args.namespace and "target" in query_params:
        options["target"] = _namespace(spark, args)

    _write_or_show(
        query(spark, args.source or _namespace(spark, args).location, **options), args
    )


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Portuguese-language business question using the published marts."""
    query, result_df = answer_question(
        args.question, _namespace(spark, args).read, args.as_of
    )
    print(query)
    _write_or_show(result_df, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="balcao", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, needs_namespace: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--namespace", required=needs_namespace, help="name of the set of tables"
        )
        sub.add_argument(
            "--warehouse",
            help="folder that holds the namespaces (default: spark.sql.warehouse.dir)",
        )
        return sub

    add_command("load", _load).add_argument(
        "--source", required=True, help="folder of the exports"
    )

    for sub in (add_command("refresh", _refresh), add_command("reload", _reload)):
        _add_source_options(sub)
        sub.add_argument(
            "--taken-at",
            type=datetime.fromisoformat,
            help="when the exports were made, in UTC",
        )
        sub.add_argument(
            "--strict",
            action="store_true",
            help="block a table on any broken fail rule",
        )
        sub.add_argument(
            "--resume",
            action="store_true",
            help="finish the latest load instead of starting a new one",
        )
        sub.add_argument(
            "--check", action="store_true", help="run the checks afterwards"
        )
        sub.add_argument(
            "--only",
            nargs="+",
            choices=TABLES,
            metavar="TABLE",
            help="these tables and their inputs",
        )
        _add_limit_options(sub)
    _add_limit_options(add_command("restate", _restate))

    sub = add_command("drift", _drift)
    _add_source_options(sub)
    sub.add_argument(
        "--name", help="name to record the load under (default: its folder)"
    )
    sub.add_argument("--max-rate-change", type=_number, default=drift.MAX_RATE_CHANGE)
    sub.add_argument(
        "--max-relative-change", type=_number, default=drift.MAX_RELATIVE_CHANGE
    )

    add_command("check", _check)
    add_command("describe", _describe)
    add_command("unused", _unused).add_argument(
        "--keep", type=int, default=2, help="versions to keep per table"
    )
    add_command("apply-feeds", _apply_feeds).add_argument(
        "--feeds", required=True, help="folder of the delivery"
    )

    sub = add_command("stream", _stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of arriving files per source",
    )
    sub.add_argument(
        "--every",
        help="batch interval, such as '1 minute' (default: stop when caught up)",
    )
    sub.add_argument("--max-files", type=int, help="files per batch")

    sub = add_command("query", _query, needs_namespace=False)
    sub.add_argument("name", choices=QUERIES, metavar="NAME")
    sub.add_argument("--source", help="folder of the exports")
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day to count or learn from"
    )
    sub.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    for field in fields(Filters)[1:]:
        sub.add_argument(_format_option(field.name), nargs="+")
    _add_output_options(sub)

    sub = add_command("ask", _ask)
    sub.add_argument("question")
    sub.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=EXPORT_DATE,
        help="the day that counts as today",
    )
    _add_output_options(sub)
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of the exports")
    parser.add_argument(
        "--prefix", default=EXPORT_PREFIX, help="what their file names start with"
    )


def _add_limit_options(parser: argparse.ArgumentParser) -> None:
    for field in fields(Policy):
        parser.add_argument(
            _format_option(field.name), type=_number, help=f"usually {field.default}"
        )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print otherwise")


def _format_option(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _number(text: str) -> Decimal:
    if not re.fullmatch(r"\d+(\.\d+)?", text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a plain number such as 1500 or 0.6"
        )
    return Decimal(text)
