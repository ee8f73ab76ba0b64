"""Trends in caseload and findings over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.functions.dates import day, months_since, whole_months
from casewatch.functions.predicates import is_time_registration, is_unclosed
from casewatch.operators.changes import (
    TRACKING_COLUMNS,
    get_latest_changes,
    drop_deleted_rows,
)
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    max_value,
    present,
    min_value,
    union_by_name,
    sum_or_zero,
)
from casewatch.operators.joins import look_up
from casewatch.operators.number_sets import BitsetLayout
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.plans.work import to_active_task_changes, select_active_tasks
from casewatch.sources.schemas import CASE_CHANGES, CASE_KEY, TASK_CHANGES
from casewatch.sources.tables import CaseTables, Source


def _sum_per_month(
    df: DataFrame, num_months: int, conditions: dict[str, Column]
) -> DataFrame:
    """Sum `count` for each condition by zero-based month index, filling empty months with zeros."""
    month_spine = df.sparkSession.range(num_months, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
    return (
        union_by_name(df.filter(F.col("month").between(0, num_months - 1)), month_spine)
        .groupBy("month")
        .agg(
            *[
                sum_or_zero(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def monthly_backlog(
    spark: SparkSession,
    source: Source,
    start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Count cases opened, closed and still open in each month from `start` up to the run date's month.

    A case closes on its latest closing date if all its details have one, but never before it opened.
    """
    tables = CaseTables(spark, source)
    num_months = whole_months(start, run_date)

    def to_month_index(col_name: str) -> Column:
        """Return the month index, clamped to -1 for earlier months and `num_months` for later or null dates."""
        return F.greatest(
            F.least(months_since(start, day(col_name)), F.lit(num_months)), F.lit(-1)
        )

    facts = aggregate_by_case(
        MeasureGroup(
            tables.cases.filter(F.col("sagsdato").isNotNull()),
            opens=min_value(to_month_index("sagsdato")),
        ),
        MeasureGroup(
            tables.details, closes=max_value(to_month_index("afslutningsdato"))
        ),
    )
    opening_month = F.col("opens")
    closing_month = F.col("closes")
    month = F.col("month")
    lifetimes = (
        facts.filter(opening_month.isNotNull())
        .groupBy(
            opening_month,
            F.greatest(
                opening_month, F.coalesce(closing_month, F.lit(num_months))
            ).alias("closes"),
        )
        .count()
        .withColumn("month", F.explode(F.sequence(opening_month, closing_month)))
    )
    conditions = {
        "opened": month == opening_month,
        "closed": month == closing_month,
        "backlog": month < closing_month,
    }
    month_start = F.add_months(F.lit(start.replace(day=1)), month)
    return _sum_per_month(lifetimes, num_months, conditions).select(
        month_start.alias("month_start"), *conditions
    )


def findings_backfill(
    spark: SparkSession,
    source: Source,
    start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Count open cases with an active task, and those with only time registration, at each past month end.

    A task is active from its start date until the day before it finished. Task status is ignored
    because it only reflects the current state.
    """
    tables = CaseTables(spark, source)
    num_months = whole_months(start, run_date)
    bitsets = BitsetLayout(first=-1, last=num_months - 1)

    def to_previous_month_index(col_name: str) -> Column:
        return F.coalesce(months_since(start, day(col_name)) - 1, F.lit(num_months))

    tasks = tables.tasks.filter(F.col("startdato").isNotNull()).select(
        CASE_KEY,
        months_since(start, day("startdato")).alias("first"),
        to_previous_month_index("afsluttetdato").alias("last"),
        is_time_registration().alias("registers_time"),
    )
    first_month = F.col("first")
    last_month = F.col("last")
    facts = aggregate_by_case(
        MeasureGroup(
            tasks.filter(first_month <= last_month),
            first=min_value(F.greatest(first_month, F.lit(0))),
            last=max_value(F.least(last_month, F.lit(num_months - 1))),
            **bitsets.union("running", first_month, last_month),
            **bitsets.union(
                "working", first_month, last_month, where=~F.col("registers_time")
            ),
        ),
        MeasureGroup(
            tables.details,
            open_until=max_value(to_previous_month_index("afslutningsdato")),
        ),
    )

    def is_time_only(month: Column) -> Column:
        return bitsets.holds("running", month) & ~bitsets.holds("working", month)

    month = F.col("month")
    last_open_month = F.least(last_month, F.col("open_until"))
    open_months = facts.filter(
        F.col("open_until").isNotNull() & (first_month <= last_open_month)
    ).withColumns(
        {
            "month": F.explode(F.sequence(first_month, last_open_month)),
            "count": F.lit(1),
        }
    )
    conditions = {
        "active_cases": bitsets.holds("running", month),
        "time_only_cases": is_time_only(month),
        "newly_time_only": is_time_only(month) & ~is_time_only(month - 1),
    }
    month_end = F.last_day(F.add_months(F.lit(start), month))
    return _sum_per_month(open_months, num_months, conditions).select(
        month_end.alias("month_end"), *conditions
    )


def findings_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Compare unclosed cases with only time registration in progress before and after applying both change feeds.

    Each finding is classified as new, kept or resolved, and resolved findings include a cause. The snapshot
    is read once: its rows also count toward the "after" state unless a change supersedes them.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        *_case_facts_before_and_after(tables), *_work_facts_before_and_after(tables)
    )

    is_unclosed_after = F.when(
        F.col("is_changed"), F.col("is_saved_unclosed")
    ).otherwise(F.col("was_unclosed"))
    was_finding = F.col("was_unclosed") & F.col("was_time_only").eqNullSafe(True)
    is_finding = is_unclosed_after & F.col("is_time_only").eqNullSafe(True)
    change_type = (
        F.when(~was_finding, "new").when(is_finding, "kept").otherwise("resolved")
    )
    cause = (
        F.when(is_finding, None)
        .when(F.col("is_gone"), "case_deleted")
        .when(~is_unclosed_after, "case_closed")
        .when(F.col("is_time_only").isNull(), "no_work")
        .otherwise("other_work")
    )
    return facts.filter(was_finding | is_finding).select(
        CASE_KEY, change_type.alias("movement"), cause.alias("cause")
    )


def _case_facts_before_and_after(tables: CaseTables) -> list[MeasureGroup]:
    changes = tables.read(CASE_CHANGES).select(CASE_KEY, *TRACKING_COLUMNS, "tilstand")
    return [
        MeasureGroup(tables.cases.filter(is_unclosed()), was_unclosed=present()),
        MeasureGroup(
            get_latest_changes(changes, CASE_KEY),
            is_changed=present(),
            is_gone=any_row(F.col("is_deleted")),
            is_saved_unclosed=any_row(~F.col("is_deleted") & is_unclosed()),
        ),
    ]


def _work_facts_before_and_after(tables: CaseTables) -> list[MeasureGroup]:
    """Build measures for whether all of a case's in-progress tasks are time registration (null if it has none)."""
    is_time_task = F.col("registers_time")
    changes = get_latest_changes(
        to_active_task_changes(tables.read(TASK_CHANGES)), "task_id"
    )
    snapshot = look_up(
        select_active_tasks(tables.tasks),
        changes.select("task_id", "change_id"),
        "task_id",
        "left",
    )
    return [
        MeasureGroup(
            snapshot,
            was_time_only=min_value(is_time_task),
            is_time_only=min_value(F.when(F.col("change_id").isNull(), is_time_task)),
        ),
        MeasureGroup(drop_deleted_rows(changes), is_time_only=min_value(is_time_task)),
    ]
