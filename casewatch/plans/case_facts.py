"""Shared case-level facts: open status and in-progress tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.predicates import (
    RuleSettings,
    is_in_progress,
    is_time_registration,
    is_unclosed,
    lacks_closing_date,
)
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    aggregate_by_key,
    max_value,
    present,
)
from casewatch.operators.joins import semi_join
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables


def aggregate_by_case(*measure_groups: MeasureGroup) -> DataFrame:
    return aggregate_by_key(CASE_KEY, *measure_groups)


def open_detail_facts(details: DataFrame) -> MeasureGroup:
    """Define `has_open_detail`, which is true if any detail row has no closing date."""
    return MeasureGroup(details.filter(lacks_closing_date()), has_open_detail=present())


def work_facts(tasks: DataFrame) -> MeasureGroup:
    """Define `has_work` (any in-progress task) and `has_other_work` (any such task other than time registration)."""
    return MeasureGroup(
        tasks.filter(is_in_progress()),
        has_work=present(),
        has_other_work=any_row(~is_time_registration()),
    )


def has_only_time_registration() -> Column:
    return F.col("has_work") & ~F.col("has_other_work")


def review_facts(reviews: DataFrame) -> MeasureGroup:
    review_id = F.col("review_id")
    return MeasureGroup(
        reviews,
        last_review=max_value(review_id),
        last_noise_review=max_value(F.when(F.col("is_noise"), review_id)),
    )


def reviewed_as_noise() -> Column:
    """Return whether the latest review marked the case as noise, or null if it has no reviews."""
    return F.when(
        F.col("last_review").isNotNull(),
        F.col("last_review").eqNullSafe(F.col("last_noise_review")),
    )


def aggregate_by_open_case(
    tables: CaseTables, *measure_groups: MeasureGroup
) -> DataFrame:
    """Aggregate the measures for each case that has both an unclosed row and a detail row with no closing date."""
    facts = aggregate_by_case(
        MeasureGroup(tables.cases.filter(is_unclosed()), is_unclosed=present()),
        open_detail_facts(tables.details),
        *measure_groups
    )
    return facts.filter(F.col("is_unclosed") & F.col("has_open_detail")).drop(
        "is_unclosed", "has_open_detail"
    )


def filter_open_cases(
    cases: DataFrame, details: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the unclosed case rows that have a detail row with no closing date."""
    return semi_join(
        cases.filter(settings.is_unclosed()),
        details.filter(lacks_closing_date()),
        CASE_KEY,
    )


def explode_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return a generator column that emits one row per label whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))
