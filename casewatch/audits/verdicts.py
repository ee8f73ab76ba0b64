"""Audits that explain why cases are included in or excluded from the time-registration report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.dates import day
from casewatch.functions.predicates import (
    is_in_progress,
    is_time_registration,
    is_unclosed,
    is_undated,
)
from casewatch.functions.rules import first_matching_rule, is_excluded
from casewatch.functions.text import LOOSE, STRICT
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    max_value,
    present,
    min_value,
)
from casewatch.plans.case_facts import (
    has_only_time_registration,
    open_detail_facts,
    aggregate_by_case,
    aggregate_by_open_case,
    work_facts,
)
from casewatch.plans.reports import task_facts, unsettled_tasks
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source


def case_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return a verdict for each case: 'reported' or the first report criterion it fails.

    For an excluded case, `rule_id` is the lowest ID among the rules matching any of its unclosed rows.
    """
    tables = CaseTables(spark, source)
    unclosed = F.col("unclosed")
    matched_rule_id = F.col("hit")
    first_rule_id = first_matching_rule(tables.rules)
    facts_df = aggregate_by_case(
        MeasureGroup(
            tables.cases.withColumns(
                {"unclosed": is_unclosed(), "hit": F.when(is_unclosed(), first_rule_id)}
            ),
            is_case=present(),
            is_unclosed=any_row(unclosed),
            is_eligible=any_row(unclosed & matched_rule_id.isNull()),
            rule_id=min_value(matched_rule_id),
        ),
        open_detail_facts(tables.details),
        task_facts(unsettled_tasks(tables.tasks)),
    )
    verdict = (
        F.when(~F.col("is_unclosed"), "closed_state")
        .when(~F.col("is_eligible"), "excluded")
        .when(~F.col("has_open_detail"), "no_open_detail")
        .when(~F.col("has_work"), "no_work")
        .when(F.col("has_other_work"), "other_work")
        .when(~F.col("has_undated_task"), "all_dated")
        .otherwise("reported")
    )
    return facts_df.filter("is_case").select(
        CASE_KEY,
        verdict.alias("verdict"),
        F.when(~F.col("is_eligible"), F.col("rule_id")).alias("rule_id"),
    )


def near_miss_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return open cases with time registration and exactly one other task in progress, along with that task.

    If the task is done but was never marked finished, the case is as stalled as the reported ones.
    """
    tables = CaseTables(spark, source)
    is_blocking = F.col("blocks")
    facts_df = aggregate_by_open_case(
        tables,
        MeasureGroup(
            tables.tasks.filter(is_in_progress()).withColumn(
                "blocks", ~is_time_registration()
            ),
            registers_time=any_row(~is_blocking),
            task_id=min_value(F.when(is_blocking, F.col("task_id"))),
            last_task_id=max_value(F.when(is_blocking, F.col("task_id"))),
            task_title=min_value(F.when(is_blocking, F.trim("titel"))),
            deadline=min_value(F.when(is_blocking, day("fristdato"))),
        ),
    )
    return facts_df.filter(
        F.col("registers_time") & (F.col("task_id") == F.col("last_task_id"))
    ).select(CASE_KEY, "task_id", "task_title", "deadline")


def null_hidden_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases with only time registration in progress where a null causes the report to drop a row.

    Both the state filter and the exclusion rules drop a row when the column they check is null.
    """
    tables = CaseTables(spark, source)
    null_checks = {
        "no_number": F.col("sagsnummer").isNull(),
        "no_title": F.col("titel").isNull(),
        "no_caseworker": F.col("sagsbehandler_brugernavn").isNull(),
        "no_state": F.col("tilstand").isNull(),
    }
    dropped_df = tables.cases.filter(
        F.greatest(*null_checks.values()) & (null_checks["no_state"] | is_unclosed())
    )
    facts_df = aggregate_by_case(
        MeasureGroup(
            dropped_df,
            is_hidden=present(),
            **{name: any_row(check) for name, check in null_checks.items()},
        ),
        open_detail_facts(tables.details),
        work_facts(tables.tasks),
    )
    return facts_df.filter(
        F.col("is_hidden") & F.col("has_open_detail") & has_only_time_registration()
    ).select(CASE_KEY, *null_checks)


def text_rule_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return cases reported under only one text comparison mode (loose or strict), along with that mode.

    Unlike Spark, a database may ignore letter case and trailing spaces. This finds the cases affected by that
    difference. Both modes are evaluated in a single pass.
    """
    tables = CaseTables(spark, source)
    modes = {"loose": LOOSE, "strict": STRICT}
    eligibility_measures = {
        f"eligible_{name}": any_row(
            is_unclosed(mode) & ~is_excluded(tables.rules, mode)
        )
        for name, mode in modes.items()
    }
    time_only_measures = {
        f"time_only_{name}": min_value(
            F.when(is_in_progress(mode), is_time_registration(mode))
        )
        for name, mode in modes.items()
    }
    # Filtering with STRICT is safe: every row that is unclosed under LOOSE is also unclosed under STRICT.
    facts_df = aggregate_by_case(
        MeasureGroup(tables.cases.filter(is_unclosed(STRICT)), **eligibility_measures),
        open_detail_facts(tables.details),
        MeasureGroup(
            unsettled_tasks(tables.tasks),
            has_undated_task=any_row(is_undated()),
            **time_only_measures,
        ),
    )
    loose, strict = (
        F.col(f"eligible_{name}") & F.col(f"time_only_{name}").eqNullSafe(True)
        for name in modes
    )
    return facts_df.filter(
        F.col("has_open_detail") & F.col("has_undated_task") & (loose != strict)
    ).select(CASE_KEY, F.when(loose, "loose").otherwise("strict").alias("only_under"))
