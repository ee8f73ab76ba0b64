"""Open cases and tasks that need follow-up. Exclusion rules are not applied here."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.functions.dates import day
from casewatch.functions.predicates import (
    caseworker,
    is_in_progress,
    is_time_registration,
    is_unclosed,
    is_undated,
    is_unfinished,
)
from casewatch.operators.fold import MeasureGroup, any_row, max_value, min_value, total
from casewatch.operators.joins import look_up
from casewatch.plans.case_facts import (
    open_detail_facts,
    filter_open_cases,
    aggregate_by_case,
    aggregate_by_open_case,
)
from casewatch.sources.schemas import CASE_KEY, CASEWORKERS
from casewatch.sources.tables import CaseTables, Source


def idle_or_deadline_only_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return open cases with no unfinished tasks, or whose unfinished tasks all have a deadline.

    These cases have no ongoing work. `first_deadline` is the earliest deadline of an unfinished task, if any.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_open_case(
        tables,
        MeasureGroup(
            tables.tasks.filter(is_unfinished()),
            has_undated_task=any_row(is_undated()),
            first_deadline=min_value(day("fristdato")),
        ),
    )
    reason = F.when(F.col("first_deadline").isNull(), "no_activity").otherwise(
        "only_deadlines"
    )
    return facts.filter(~F.col("has_undated_task")).select(
        CASE_KEY, reason.alias("reason"), "first_deadline"
    )


def open_tasks_without_start_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return open cases with unfinished tasks that have no start date (created but never started).

    Tasks are deduplicated by ID. `marked_in_progress` counts those whose status is nevertheless in progress.
    """
    tables = CaseTables(spark, source)
    unstarted_tasks = (
        tables.tasks.filter(is_unfinished() & F.col("startdato").isNull())
        .groupBy(CASE_KEY, "task_id")
        .agg(
            F.bool_or(is_in_progress()).alias("in_progress"),
            F.min(day("fristdato")).alias("deadline"),
        )
    )
    measures = MeasureGroup(
        unstarted_tasks,
        unstarted_tasks=total(F.lit(1)),
        marked_in_progress=total(F.col("in_progress")),
        first_deadline=min_value(F.col("deadline")),
    )
    return aggregate_by_open_case(tables, measures).filter(F.col("unstarted_tasks") > 0)


def overdue_tasks(
    spark: SparkSession, source: Source, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return unfinished, in-progress tasks on open cases with a deadline before the run date.

    Multiple versions of a task are deduplicated, keeping the earliest missed deadline.
    """
    tables = CaseTables(spark, source)
    overdue = tables.tasks.filter(
        F.col(CASE_KEY).isNotNull()
        & is_unfinished()
        & (day("fristdato") < run_date)
        & is_in_progress()
    ).select(CASE_KEY, "task_id", day("fristdato").alias("deadline"))
    return (
        look_up(overdue, aggregate_by_open_case(tables), CASE_KEY, "left_semi")
        .groupBy(CASE_KEY, "task_id")
        .agg(F.min("deadline").alias("deadline"))
        .withColumn("days_overdue", F.datediff(F.lit(run_date), "deadline"))
    )


def dormant_cases(
    spark: SparkSession,
    source: Source,
    run_date: date = defaults.RUN_DATE,
    max_idle_days: int = 180,
) -> DataFrame:
    """Return open cases that have been idle for more than `max_idle_days` or have no activity at all.

    Activity is the opening of the case or the start or finish of any task other than time
    registration. Dates after the run date are ignored.
    """
    tables = CaseTables(spark, source)
    opening_date, start_date, finish_date = (
        F.when(day(col_name) <= run_date, day(col_name))
        for col_name in ("sagsdato", "startdato", "afsluttetdato")
    )
    facts = aggregate_by_case(
        MeasureGroup(
            tables.cases,
            is_unclosed=any_row(is_unclosed()),
            last_activity=max_value(opening_date),
        ),
        open_detail_facts(tables.details),
        MeasureGroup(
            tables.tasks.filter(~is_time_registration()),
            last_activity=max_value(F.greatest(start_date, finish_date)),
        ),
    )
    idle_days = F.datediff(F.lit(run_date), "last_activity")
    is_dormant = idle_days.isNull() | (idle_days > max_idle_days)
    return facts.filter(
        F.col("is_unclosed") & F.col("has_open_detail") & is_dormant
    ).select(CASE_KEY, "last_activity", idle_days.alias("idle_days"))


def unattended_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return open cases that need reassignment because their caseworker is missing, unknown or inactive.

    Each open row is checked independently, so a case is listed even if another of its rows has an active caseworker.
    """
    tables = CaseTables(spark, source)
    caseworkers = tables.read(CASEWORKERS).withColumnRenamed(
        "username", "sagsbehandler"
    )
    reason = (
        F.when(F.col("sagsbehandler").isNull(), "missing")
        .when(F.col("is_active").isNull(), "unknown")
        .when(~F.col("is_active"), "left")
    )
    # Join the caseworker table first so that most rows are filtered out before the shuffle on the case key.
    joined_cases = look_up(
        tables.cases.select(CASE_KEY, "tilstand", caseworker()),
        caseworkers,
        "sagsbehandler",
        "left",
    )
    unattended = joined_cases.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return (
        filter_open_cases(unattended, tables.details)
        .select(CASE_KEY, "sagsbehandler", "reason", "team")
        .distinct()
    )
