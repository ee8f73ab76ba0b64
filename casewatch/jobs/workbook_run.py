"""End-to-end daily job that loads the source and publishes two workbooks, retried as a single unit."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casewatch import defaults
from casewatch.files import Location
from casewatch.functions.predicates import RuleSettings
from casewatch.jobs.report_runs import ReportRun, rows_per_case_number
from casewatch.jobs.retry import RetryPolicy
from casewatch.jobs.snapshot import snapshot_for_reports
from casewatch.plans.reports import NO_ACTIVITY, TIME_REGISTRATION_ONLY
from casewatch.session import resolve_output_dir
from casewatch.sinks.workbook import Workbook
from casewatch.sources.database import Database
from casewatch.sources.tables import Source

WORKBOOK_REPORTS = (NO_ACTIVITY.name, TIME_REGISTRATION_ONLY.name)


def source_to_workbooks_run(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
    settings: RuleSettings = RuleSettings(),
    *,
    database: Database | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Load the sources, publish both reports as workbooks, and count the published rows per case number.

    Each attempt takes a new snapshot of the tables and rules, shared by both reports. If `database` is given, only
    the rules come from `source`. If every attempt fails, existing workbooks are left intact and the result is empty
    unless `retry` is configured to raise.
    """
    output = resolve_output_dir(spark, output)
    load_snapshot = partial(
        snapshot_for_reports, spark, source, output, run_date, database
    )
    run = ReportRun(
        spark, load_snapshot, output, run_date, settings=settings, form=Workbook()
    )
    if retry.run(lambda: run.write(WORKBOOK_REPORTS)) is None:
        return spark.createDataFrame(
            [], "report string, sagsnummer string, row_count long"
        )
    return rows_per_case_number(spark, output, run_date, WORKBOOK_REPORTS, Workbook())
