"""Report jobs: the scheduled multi-report run and the single-report runs."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.files import Location
from casewatch.functions.predicates import RuleSettings, is_unclosed
from casewatch.functions.rules import ExclusionRule
from casewatch.jobs.retry import RetryPolicy
from casewatch.operators.fold import union_by_name, sum_or_zero
from casewatch.plans.as_of import source_as_of
from casewatch.plans.layout import build_report_rows
from casewatch.plans.reports import (
    DAILY_REPORTS,
    NO_ACTIVITY,
    TIME_REGISTRATION_ONLY,
    UNDATED_OR_TASKLESS,
    get_report,
    build_combined_report_rows,
    unsettled_tasks,
)
from casewatch.session import resolve_output_dir
from casewatch.sinks.publication import publishing
from casewatch.sinks.report_folder import PARQUET, Csv, ReportFolder, ReportFormat
from casewatch.sinks.workbook import Workbook
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

UNCLOSED_CASES = "unclosed_cases"
UNCLOSED_CASES_WORKBOOKS = "unclosed_cases_workbooks"
_SUMMARY_SCHEMA = "report string, folder string, row_count long, case_count long"


class ReportRun:
    """Writes reports from one source to `<output>/<yyyyMMdd> <report>`, overwriting only that date's output.

    `source` may be a loader function, which is called on every write. `rules` overrides the source's rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | Callable[[], Source],
        output: Location | None = None,
        run_date: date = defaults.RUN_DATE,
        *,
        rules: Sequence[ExclusionRule] | None = None,
        settings: RuleSettings = RuleSettings(),
        form: ReportFormat = PARQUET,
    ):
        self._spark = spark
        self._source = source
        self._output = resolve_output_dir(spark, output)
        self._run_date = run_date
        self._rules = rules
        self._settings = settings
        self._form = form

    def folder(self, name: str) -> ReportFolder:
        return ReportFolder(self._spark, self._output, self._run_date, name, self._form)

    def write(self, report_names: Sequence[str]) -> DataFrame:
        """Write the named reports from a single load of the sources and return their rows for `summarize`.

        Reports are staged and published together once all are complete, so a failed run leaves existing ones intact.
        """
        reports = [get_report(name) for name in report_names]
        tables = CaseTables(
            self._spark, self._source() if callable(self._source) else self._source
        )
        reports_df = build_combined_report_rows(
            tables,
            reports,
            tables.rules if self._rules is None else self._rules,
            self._settings,
        )
        with publishing(self._spark, self._output) as staging_dir:
            for report in reports:
                form = self._form.titled(self._run_date, report.title)
                folder = ReportFolder(
                    self._spark, self._output, self._run_date, report.name, form
                )
                folder.write_draft(reports_df.filter(report.name), staging_dir)
        return reports_df

    def summarize(
        self, reports_df: DataFrame, report_names: Sequence[str]
    ) -> DataFrame:
        """Return one row per report with its folder, row count and case count."""
        summary_structs = [
            F.struct(
                F.lit(name).alias("report"),
                F.lit(self.folder(name).name).alias("folder"),
                sum_or_zero(F.when(F.col(name), F.col("count"))).alias("row_count"),
                F.count_if(name).alias("case_count"),
            )
            for name in report_names
        ]
        per_case_df = reports_df.groupBy(CASE_KEY, *report_names).count()
        return per_case_df.agg(F.array(*summary_structs).alias("reports")).select(
            F.inline("reports")
        )


def daily_report_run(
    spark: SparkSession,
    source: Source | Callable[[], Source],
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
    *,
    reports: Sequence[str] = DAILY_REPORTS,
    rules: Sequence[ExclusionRule] | None = None,
    settings: RuleSettings = RuleSettings(),
    form: ReportFormat = PARQUET,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Write the scheduled daily reports and return each report's folder, row count and case count.

    Each retry reloads the sources and rewrites all reports to keep them consistent with each other.
    If every attempt fails, the result is empty unless `retry` is configured to raise.
    """
    run = ReportRun(
        spark, source, output, run_date, rules=rules, settings=settings, form=form
    )
    reports_df = retry.run(lambda: run.write(reports))
    return (
        spark.createDataFrame([], _SUMMARY_SCHEMA)
        if reports_df is None
        else run.summarize(reports_df, reports)
    )


def rows_per_case_number(
    spark: SparkSession,
    output: Location,
    run_date: date,
    reports: Sequence[str] = DAILY_REPORTS,
    form: ReportFormat = PARQUET,
) -> DataFrame:
    """Count the rows per case number in each of a date's published reports, for reconciliation after a restart."""
    folders = {
        name: ReportFolder(spark, output, run_date, name, form) for name in reports
    }
    report_dfs = [
        folder.read().withColumn("report", F.lit(name))
        for name, folder in folders.items()
    ]
    return (
        union_by_name(*report_dfs)
        .groupBy("report", "sagsnummer")
        .agg(F.count("*").alias("row_count"))
    )


def single_report_run(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
    *,
    report: str = UNDATED_OR_TASKLESS.name,
    rules: Sequence[ExclusionRule] | None = None,
    settings: RuleSettings = RuleSettings(),
    form: ReportFormat = PARQUET,
) -> DataFrame:
    """Write one named report on demand and return the written rows. Other reports are unaffected."""
    run = ReportRun(
        spark, source, output, run_date, rules=rules, settings=settings, form=form
    )
    run.write([report])
    return run.folder(report).read()


def time_registration_report(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
    *,
    rules: Sequence[ExclusionRule] | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Write and return the open cases that have an undated task and only time registration in progress.

    The in-progress task makes these cases look active in the case system, although nobody is working on them.
    """
    report = TIME_REGISTRATION_ONLY.name
    return single_report_run(
        spark, source, output, run_date, report=report, rules=rules, settings=settings
    )


def updated_time_registration_report(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.LATER_RUN_DATE,
) -> DataFrame:
    """Run the time-registration report for a date after the snapshot, using change feeds instead of a new extract."""
    return time_registration_report(
        spark, source_as_of(spark, source, run_date, unsettled_tasks), output, run_date
    )


def no_activity_report(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
    *,
    rules: Sequence[ExclusionRule] | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Write and return the open cases that have no unfinished tasks, or only ones with a deadline.

    These cases have no open-ended work. The exclusion rules and columns match the other reports.
    """
    return single_report_run(
        spark,
        source,
        output,
        run_date,
        report=NO_ACTIVITY.name,
        rules=rules,
        settings=settings,
    )


def report_csv_export(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Export all unclosed cases as CSV files for spreadsheets, and return the values read back as strings."""
    return _export_unclosed_cases(
        spark, source, output, run_date, UNCLOSED_CASES, Csv()
    )


def report_workbook_export(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Export all unclosed cases as spreadsheet workbooks, and return the rows read back from them."""
    form = Workbook().titled(run_date, "Uafsluttede sager")
    return _export_unclosed_cases(
        spark, source, output, run_date, UNCLOSED_CASES_WORKBOOKS, form
    )


def _export_unclosed_cases(
    spark: SparkSession,
    source: Source,
    output: Location | None,
    run_date: date,
    name: str,
    form: ReportFormat,
) -> DataFrame:
    tables = CaseTables(spark, source)
    folder = ReportFolder(
        spark, resolve_output_dir(spark, output), run_date, name, form
    )
    folder.write(build_report_rows(tables.cases.filter(is_unclosed()), tables.details))
    return folder.read()
