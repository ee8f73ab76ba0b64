"""Report definitions and case selection.

A case is eligible if it has an unclosed row that matches no exclusion rule and a detail row with
no closing date. Its tasks then determine which reports include it. Selection is by case key: once
a key qualifies, all its case and detail rows are included, even closed or excluded ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.errors import BusinessError
from casewatch.functions.predicates import RuleSettings, is_undated, may_be_in_progress
from casewatch.functions.rules import ExclusionRule, is_excluded
from casewatch.operators.fold import MeasureGroup, any_row, present
from casewatch.operators.joins import join_for_members
from casewatch.plans.case_facts import (
    has_only_time_registration,
    open_detail_facts,
    aggregate_by_case,
)
from casewatch.plans.layout import select_case_columns, select_detail_columns
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables


@dataclass(frozen=True)
class Report:
    """A named predicate over the `task_facts` columns, with a display title.

    Most tasks are finished, and those are only needed by reports that check whether a case has any tasks.
    """

    name: str
    title: str
    selects: Callable[[], Column]
    needs_all_tasks: bool = False


UNDATED_OR_TASKLESS = Report(
    "undated_or_taskless",
    "Sager uden opgaver eller med udaterede opgaver",
    lambda: F.col("has_undated_task") | ~F.col("has_task"),
    needs_all_tasks=True,
)
TIME_REGISTRATION_ONLY = Report(
    "time_registration_only",
    "Sager kun med tidsregistreringsaktivitet",
    lambda: F.col("has_undated_task") & has_only_time_registration(),
)
NO_ACTIVITY = Report(
    "no_activity",
    "Sager uden aktivitet eller kun med tidsbegrænsede aktiviteter",
    lambda: ~F.col("has_undated_task"),
)

REPORTS = {
    report.name: report
    for report in (UNDATED_OR_TASKLESS, TIME_REGISTRATION_ONLY, NO_ACTIVITY)
}
DAILY_REPORTS = (UNDATED_OR_TASKLESS.name, TIME_REGISTRATION_ONLY.name)


def get_report(name: str) -> Report:
    if name not in REPORTS:
        raise BusinessError(
            f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name]


def unsettled_tasks(
    tasks: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Filter to tasks that can affect `task_facts` other than `has_task`. The filter supports predicate pushdown."""
    return tasks.filter(
        is_undated() | may_be_in_progress(settings.in_progress_statuses)
    )


def task_facts(
    tasks: DataFrame, settings: RuleSettings = RuleSettings()
) -> MeasureGroup:
    in_progress = settings.is_in_progress()
    return MeasureGroup(
        tasks,
        has_task=present(),
        has_undated_task=any_row(is_undated()),
        has_work=any_row(in_progress),
        has_other_work=any_row(in_progress & ~settings.is_time_registration()),
    )


def find_reported_cases(
    tables: CaseTables,
    reports: Sequence[Report],
    rules: Sequence[ExclusionRule],
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return one row per case selected by any report, with a boolean column named after each report."""
    needs_all_tasks = any(report.needs_all_tasks for report in reports)
    facts = aggregate_by_case(
        MeasureGroup(
            tables.cases.filter(settings.is_unclosed()),
            is_eligible=any_row(~is_excluded(rules, settings.mode)),
        ),
        open_detail_facts(tables.details),
        task_facts(
            (
                tables.tasks
                if needs_all_tasks
                else unsettled_tasks(tables.tasks, settings)
            ),
            settings,
        ),
    )
    return (
        facts.filter(F.col("is_eligible") & F.col("has_open_detail"))
        .select(CASE_KEY, *[report.selects().alias(report.name) for report in reports])
        .filter(F.greatest(F.lit(False), *[report.name for report in reports]))
    )


def build_combined_report_rows(
    tables: CaseTables,
    reports: Sequence[Report],
    rules: Sequence[ExclusionRule],
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Build the rows for all reports at once, with the case key and a membership flag per report."""
    reported_cases = find_reported_cases(tables, reports, rules, settings)
    return join_for_members(
        select_case_columns(tables.cases),
        select_detail_columns(tables.details),
        reported_cases,
        CASE_KEY,
    )
