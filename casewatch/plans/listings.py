"""Drill-down views over the full case register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.dates import day
from casewatch.functions.predicates import is_unclosed
from casewatch.operators.fold import MeasureGroup, max_value, sum_or_zero, total
from casewatch.operators.joins import pair_or_keep_rows
from casewatch.operators.ranking import sort_with_rank
from casewatch.plans import layout
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.session import materialize
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source


def case_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all cases joined to their details in the report layout, sorted and ranked by case number.

    This is an unfiltered report for case lookups. Cases without details are omitted. Ties share a rank, and the sort
    is lexicographic, so 'S2023-9' comes after 'S2023-118'.
    """
    tables = CaseTables(spark, source)
    register = layout.build_report_rows(tables.cases, tables.details).select(
        *layout.REPORT_COLUMNS
    )
    return sort_with_rank(materialize(register), layout.SORT_COLUMN, "sort_rank")


def case_task_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Left join unclosed case rows to their tasks, for investigating findings.

    A case row without tasks appears once, with null task columns. Duplicate keys on both sides multiply the rows.
    """
    tables = CaseTables(spark, source)
    cases = tables.cases.filter(is_unclosed()).select(
        CASE_KEY, F.trim("sagsnummer").alias("sagsnummer")
    )
    tasks = tables.tasks.select(
        CASE_KEY,
        "task_id",
        F.trim("status").alias("status"),
        F.trim("titel").alias("task_title"),
        day("afsluttetdato").alias("afsluttetdato"),
        day("fristdato").alias("fristdato"),
    )
    return pair_or_keep_rows(cases, tasks, CASE_KEY)


def report_column_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the row count and column display widths of the full register.

    This avoids building the register: only per-case cell lengths and row counts are shuffled.
    """
    tables = CaseTables(spark, source)

    def build_size_measures(df: DataFrame, count_column: str) -> MeasureGroup:
        max_lengths = {
            name: max_value(layout.display_length(df, name))
            for name in df.columns
            if name != CASE_KEY
        }
        return MeasureGroup(df, **max_lengths, **{count_column: total(F.lit(1))})

    facts = aggregate_by_case(
        build_size_measures(layout.select_case_columns(tables.cases), "case_rows"),
        build_size_measures(
            layout.select_detail_columns(tables.details), "detail_rows"
        ),
    )
    joined_row_count = F.col("case_rows") * F.col("detail_rows")
    return layout.widths_from_lengths(
        facts.filter(joined_row_count > 0),
        sum_or_zero(joined_row_count),
        layout.HEADINGS,
    )
