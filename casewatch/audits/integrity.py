"""Source data integrity checks for invalid keys, conflicting states and out-of-order dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.dates import day
from casewatch.functions.predicates import is_closed, is_unclosed, lacks_closing_date
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    present,
    min_value,
    union_by_name,
    sum_or_zero,
)
from casewatch.operators.joins import look_up
from casewatch.plans.case_facts import (
    explode_matching_labels,
    aggregate_by_case,
    work_facts,
)
from casewatch.sources.schemas import CASE_KEY, CASES, REPORT_SOURCES
from casewatch.sources.tables import CaseTables, Source


def key_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, duplicate, orphaned and missing case keys, and exact duplicate rows, per source table.

    These issues determine which rows a report drops or duplicates.
    """
    tables = CaseTables(spark, source)
    keys = union_by_name(
        *[
            tables.read(table).select(CASE_KEY, F.lit(1).alias(table))
            for table in REPORT_SOURCES
        ]
    )
    rows_per_key = keys.groupBy(CASE_KEY).agg(
        *[F.count(table).alias(table) for table in REPORT_SOURCES]
    )
    metrics = rows_per_key.agg(
        F.array(*map(_key_metrics, REPORT_SOURCES)).alias("tables")
    ).select(F.inline("tables"))
    distinct_row_counts = [
        F.when(
            F.col("table_name") == table,
            tables.read(table).distinct().agg(F.count("*")).scalar(),
        )
        for table in REPORT_SOURCES
    ]
    return metrics.select(
        "table_name",
        "row_count",
        "null_key_rows",
        "distinct_keys",
        "repeated_keys",
        "max_rows_per_key",
        (F.col("row_count") - F.coalesce(*distinct_row_counts)).alias("surplus_rows"),
        "orphan_rows",
        "absent_cases",
    )


def _key_metrics(table: str) -> Column:
    row_count = F.col(table)
    has_key = F.col(CASE_KEY).isNotNull()
    case_exists = F.col(CASES) > 0
    return F.struct(
        F.lit(table).alias("table_name"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(F.when(~has_key, row_count)).alias("null_key_rows"),
        F.count_if(has_key & (row_count > 0)).alias("distinct_keys"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(has_key, row_count)), F.lit(0)).alias(
            "max_rows_per_key"
        ),
        sum_or_zero(F.when(has_key & ~case_exists, row_count)).alias("orphan_rows"),
        F.count_if(has_key & case_exists & (row_count == 0)).alias("absent_cases"),
    )


def state_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per case and type of conflict between its state, closing dates and tasks.

    Reports treat a case as open only if its state and dates agree, so an incorrect value can hide it.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        MeasureGroup(
            tables.cases,
            marked_closed=any_row(is_closed()),
            marked_open=any_row(is_unclosed()),
        ),
        MeasureGroup(
            tables.details,
            has_detail=present(),
            has_open_detail=any_row(lacks_closing_date()),
        ),
        work_facts(tables.tasks),
    )
    marked_closed = F.col("marked_closed")
    marked_open = F.col("marked_open")
    conflicts = {
        "mixed_states": marked_closed & marked_open,
        "closed_without_date": marked_closed & F.col("has_open_detail"),
        "open_with_date": marked_open & F.col("has_detail") & ~F.col("has_open_detail"),
        "closed_with_work": marked_closed & F.col("has_work"),
    }
    return facts.select(CASE_KEY, explode_matching_labels(conflicts).alias("conflict"))


def date_order_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and largest discrepancy in days per case and type of date order violation.

    These rows distort all duration metrics. Dates are compared as calendar days, using each case's earliest opening date.
    """
    tables = CaseTables(spark, source)
    opening_dates = aggregate_by_case(
        MeasureGroup(tables.cases, opened=min_value(day("sagsdato")))
    )
    dates = union_by_name(
        tables.details.filter(F.col("afgoerelsedato").isNotNull()).select(
            CASE_KEY,
            day("afgoerelsedato").alias("decided"),
            day("afslutningsdato").alias("closed"),
        ),
        tables.tasks.filter(F.col("startdato").isNotNull()).select(
            CASE_KEY,
            day("startdato").alias("started"),
            day("afsluttetdato").alias("finished"),
        ),
    )
    violation_days = {
        "decided_before_opened": F.datediff("opened", "decided"),
        "closed_before_decided": F.datediff("decided", "closed"),
        "task_before_case": F.datediff("opened", "started"),
        "finished_before_start": F.datediff("started", "finished"),
    }
    return (
        look_up(dates, opening_dates, CASE_KEY)
        .withColumns(violation_days)
        .unpivot(CASE_KEY, list(violation_days), "problem", "days")
        .filter(F.col("days") > 0)
        .groupBy(CASE_KEY, "problem")
        .agg(F.count("*").alias("bad_rows"), F.max("days").alias("worst_days"))
    )
