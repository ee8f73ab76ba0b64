"""Command-line interface. Results are written to the output folder; row contents are never printed."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from casewatch import files
from casewatch.catalog import QUERIES, STREAM_JOBS
from casewatch.errors import BusinessError, IncompleteOutputError, TooManyFailuresError
from casewatch.functions.predicates import RuleSettings
from casewatch.jobs.report_runs import ReportRun, daily_report_run
from casewatch.jobs.retry import RetryPolicy
from casewatch.jobs.snapshot import snapshot_for_reports, take_snapshot
from casewatch.plans.as_of import source_as_of
from casewatch.plans.reports import DAILY_REPORTS, REPORTS
from casewatch.session import build_session
from casewatch.sinks.publication import publishing
from casewatch.sinks.report_folder import PARQUET, Csv, dated_name
from casewatch.sinks.workbook import Workbook
from casewatch.sources.database import Database
from casewatch.sources.schemas import SCHEMAS
from casewatch.sources.tables import Source, resolve_table_locations

log = logging.getLogger(__name__)

FORMATS = {"parquet": PARQUET, "csv": Csv(), "xlsx": Workbook()}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casewatch").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (BusinessError, IncompleteOutputError, TooManyFailuresError) as error:
        log.error("%s", error)
        return 1
    return 0


def _resolve_source(options: argparse.Namespace) -> Source:
    return {**resolve_table_locations(options.source), **dict(options.table)}


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    base_source = _resolve_source(options)
    return (
        source_as_of(spark, base_source, options.run_date)
        if options.apply_changes
        else base_source
    )


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    def load_source() -> Source:
        source = _source(spark, options)
        if options.snapshot or options.database:
            return snapshot_for_reports(
                spark, source, options.output, options.run_date, options.database
            )
        return source

    daily_report_run(
        spark,
        load_source,
        options.output,
        options.run_date,
        reports=options.reports,
        settings=options.settings,
        form=FORMATS[options.format],
        retry=RetryPolicy(fail_when_exhausted=options.fail_when_exhausted),
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _source(spark, options)
    output_format = FORMATS[options.format]
    run = ReportRun(
        spark,
        source,
        options.output,
        options.run_date,
        settings=options.settings,
        form=output_format,
    )
    run.write([options.name])


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    params = inspect.signature(query).parameters
    if "settings" not in params and options.settings != RuleSettings():
        raise BusinessError(f"{options.name} takes no settings")
    kwargs = {
        "output": options.output,
        "run_date": options.run_date,
        "run_dates": [options.run_date],
        "settings": options.settings,
    }
    result_df = query(
        spark,
        _source(spark, options),
        **{name: kwargs[name] for name in kwargs if name in params},
    )
    if "output" not in params:
        with publishing(result_df.sparkSession, options.output) as staging_dir:
            files.writer_with_success_marker(result_df).parquet(
                files.child(staging_dir, dated_name(options.run_date, options.name))
            )
    log.info("%s is written under %s", options.name, options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.name](spark, _resolve_source(options), options.output)
    job.start(options.interval).awaitTermination()


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = options.database.tables(spark)
    for table, location in take_snapshot(
        spark, tables, options.output, options.run_date
    ).items():
        log.info("extracted %s to %s", table, location)


def _json_config_loader(config_cls: type) -> Callable[[str], object]:
    """Return an argparse type converter that loads a JSON file into the given dataclass."""

    def load_config(path: str) -> object:
        try:
            return config_cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError, BusinessError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error

    return load_config


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {', '.join(SCHEMAS)}"
        )
    return table, location


def _build_parser() -> argparse.ArgumentParser:
    source_parser, output_parser, date_parser, format_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source_parser.add_argument(
        "--source",
        required=True,
        help="folder that holds <table>.parquet for each table",
    )
    source_parser.add_argument(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="TABLE=LOCATION",
        help="a table that is kept elsewhere",
    )
    output_parser.add_argument("--output", required=True, help="folder to write under")
    date_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd; today if omitted",
    )
    format_parser.add_argument("--format", choices=FORMATS, default="parquet")
    batch_parser = argparse.ArgumentParser(
        add_help=False, parents=[source_parser, output_parser, date_parser]
    )
    batch_parser.add_argument(
        "--apply-changes",
        action="store_true",
        help="bring cases and tasks up to the run date from the change feeds",
    )
    batch_parser.add_argument(
        "--settings",
        type=_json_config_loader(RuleSettings),
        default=RuleSettings(),
        help=f"JSON file: {', '.join(field.name for field in fields(RuleSettings))}",
    )
    database_kwargs = {
        "type": _json_config_loader(Database),
        "help": "JSON file: url, names, properties, connections",
    }

    parser = argparse.ArgumentParser(
        prog="casewatch", description="Housekeeping reports for building cases."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query and job")

    daily_parser = subparsers.add_parser(
        "daily", parents=[batch_parser, format_parser], help="the scheduled report run"
    )
    daily_parser.add_argument(
        "--reports", nargs="+", choices=REPORTS, default=DAILY_REPORTS
    )
    daily_parser.add_argument(
        "--fail-when-exhausted",
        action="store_true",
        help="exit with 1 if all three tries fail",
    )
    daily_parser.add_argument(
        "--snapshot",
        action="store_true",
        help="in each try, first copy the tables and rules",
    )
    daily_parser.add_argument("--database", **database_kwargs)
    daily_parser.set_defaults(run=_run_daily)

    report_parser = subparsers.add_parser(
        "report", parents=[batch_parser, format_parser], help="write one report"
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.set_defaults(run=_run_report)

    query_parser = subparsers.add_parser(
        "query", parents=[batch_parser], help="run one query or job"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.set_defaults(run=_run_query)

    stream_parser = subparsers.add_parser(
        "stream", parents=[source_parser, output_parser], help="follow the change feeds"
    )
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    stream_parser.set_defaults(run=_run_stream)

    extract_parser = subparsers.add_parser(
        "extract",
        parents=[output_parser, date_parser],
        help="copy the case database to a snapshot",
    )
    extract_parser.add_argument("--database", required=True, **database_kwargs)
    extract_parser.set_defaults(run=_run_extract)
    return parser
