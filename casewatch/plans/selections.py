"""The individual report filters, exposed as standalone queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.predicates import (
    TIME_REGISTRATION,
    RuleSettings,
    is_undated,
    title_contains,
)
from casewatch.functions.rules import is_excluded
from casewatch.operators.fold import MeasureGroup, any_row, present, total
from casewatch.operators.joins import semi_join
from casewatch.plans.case_facts import (
    explode_matching_labels,
    filter_open_cases,
    aggregate_by_case,
)
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

# Task title substrings that identify time registration, waiting and hearings.
PASSIVE_WORK_PATTERNS = (TIME_REGISTRATION, "Afventer", "høring")


def exclusion_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Filter out case rows that match an exclusion rule, such as test, template and admin cases.

    Rows are evaluated independently and returned unchanged, including duplicates and rows with null keys.
    """
    tables = CaseTables(spark, source)
    return tables.cases.filter(~is_excluded(tables.rules))


def open_cases(
    spark: SparkSession, source: Source, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return, unchanged, the case rows that have both an unclosed state and a missing closing date.

    State and closing date can disagree, so both are checked. One detail row with no closing date is enough, and a
    case without details is not considered open.
    """
    tables = CaseTables(spark, source)
    return filter_open_cases(tables.cases, tables.details, settings)


def cases_with_task_in_progress(
    spark: SparkSession, source: Source, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the case rows with at least one in-progress task, regardless of case state.

    The semi join preserves duplicate case rows and does not fan out when several tasks match.
    """
    tables = CaseTables(spark, source)
    return semi_join(
        tables.cases, tables.tasks.filter(settings.is_in_progress()), CASE_KEY
    )


def undated_or_taskless_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases in any state that have no tasks, or a task with neither a finish date nor a deadline.

    Such work has no deadline to trigger a follow-up. `undated_rows` counts undated task rows, including duplicates.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        MeasureGroup(tables.cases, is_case=present()),
        MeasureGroup(
            tables.tasks, has_task=present(), undated_rows=total(is_undated())
        ),
    )
    reason = F.when(F.col("has_task"), "undated_task").otherwise("no_task")
    return facts.filter(
        F.col("is_case") & (~F.col("has_task") | (F.col("undated_rows") > 0))
    ).select(CASE_KEY, reason.alias("reason"), "undated_rows")


def all_tasks_match(
    spark: SparkSession,
    source: Source,
    patterns: Sequence[str] = PASSIVE_WORK_PATTERNS,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """For each pattern, return the cases that have in-progress tasks, all with the pattern in their title.

    A null title matches no pattern and so disqualifies its case. All patterns are evaluated in a single pass.
    """
    tables = CaseTables(spark, source)
    mismatch_columns = {
        pattern: f"misses_{index}" for index, pattern in enumerate(patterns)
    }
    facts = aggregate_by_case(
        MeasureGroup(tables.cases, is_case=present()),
        MeasureGroup(
            tables.tasks.filter(settings.is_in_progress()),
            has_work=present(),
            **{
                name: any_row(~title_contains(pattern, settings.mode))
                for pattern, name in mismatch_columns.items()
            },
        ),
    )
    matched_pattern = explode_matching_labels(
        {pattern: ~F.col(name) for pattern, name in mismatch_columns.items()}
    )
    return facts.filter(F.col("is_case") & F.col("has_work")).select(
        matched_pattern.alias("title_pattern"), CASE_KEY
    )


def task_match_counts(
    spark: SparkSession, source: Source, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Count in-progress task rows per case key, and how many of them are time registration or untitled.

    These counts explain why the report classifies a case as having only time registration.
    """
    return (
        CaseTables(spark, source)
        .tasks.filter(F.col(CASE_KEY).isNotNull() & settings.is_in_progress())
        .groupBy(CASE_KEY)
        .agg(
            F.count("*").alias("in_progress"),
            F.count_if(settings.is_time_registration()).alias("time_registration"),
            F.count_if(F.col("titel").isNull()).alias("untitled"),
        )
        .withColumn(
            "only_time_registration", F.col("time_registration") == F.col("in_progress")
        )
    )
