"""Test the scheduled run's recovery using fault injection.

Detection and cleanup of an interrupted write depend on the storage system and its commit protocol,
so run this against a new output location before using it for reports.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults, files
from casewatch.errors import BusinessError
from casewatch.jobs.report_runs import daily_report_run, rows_per_case_number
from casewatch.jobs.retry import RetryPolicy
from casewatch.session import resolve_output_dir
from casewatch.sinks.report_folder import Parquet
from casewatch.sources.tables import Source


class InjectedFailure(Exception):
    """Raised to abort the first attempt of the recovery test."""


@dataclass
class _FailOnSecondReport(Parquet):
    """Simulates a worst-case failure on the second write: partial output with no success marker."""

    writes: int = 0

    def write(self, df: DataFrame, folder: str) -> None:
        self.writes += 1
        if self.writes != 2:
            super().write(df, folder)
            return
        partial_df = df.filter(F.hash(*df.columns) > 0)
        files.writer_with_success_marker(partial_df).option(
            files.SUCCESS_MARKER_OPTION, "false"
        ).parquet(folder)
        if files.is_complete(df.sparkSession, folder):
            raise BusinessError(
                f"{folder} passes for complete although its write was stopped"
            )
        raise InjectedFailure


def report_run_restart(
    spark: SparkSession,
    source: Source,
    output: files.Location | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Fail the scheduled run during its second report, let it retry, and count the published rows.

    The counts are per report and case number, and must match those of an uninterrupted run.
    """
    output = resolve_output_dir(spark, output)
    retry = RetryPolicy(fail_when_exhausted=True)
    daily_report_run(
        spark, source, output, run_date, form=_FailOnSecondReport(), retry=retry
    )
    return rows_per_case_number(spark, output, run_date)
