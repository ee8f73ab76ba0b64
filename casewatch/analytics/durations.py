"""Duration metrics: decision lead times, time to close and activity gaps."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.functions.dates import day
from casewatch.functions.predicates import is_time_registration, lacks_closing_date
from casewatch.functions.text import normalize_or_null
from casewatch.operators.fold import MeasureGroup, any_row, max_value, min_value
from casewatch.operators.joins import look_up
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

# The source system uses 1900-01-01 as a sentinel for unknown dates.
MIN_VALID_DATE = date(1901, 1, 1)


def decision_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median and p90 of days from opening to first decision, per case type and year.

    Percentiles are computed from a histogram of lead times, so memory per group is bounded by
    the number of distinct durations rather than the number of cases.
    """
    tables = CaseTables(spark, source)
    opening_dates = aggregate_by_case(
        MeasureGroup(
            tables.cases.filter(day("sagsdato") >= MIN_VALID_DATE),
            opened=min_value(day("sagsdato")),
        )
    )
    decisions = tables.details.filter(
        F.col(CASE_KEY).isNotNull() & (day("afgoerelsedato") >= MIN_VALID_DATE)
    ).select(
        CASE_KEY,
        normalize_or_null("sagsart").alias("sagsart"),
        day("afgoerelsedato").alias("decided"),
    )
    days, case_count = F.col("days"), F.col("count")
    histogram = (
        look_up(decisions, opening_dates, CASE_KEY)
        .groupBy(CASE_KEY, "sagsart", "opened")
        .agg(F.min("decided").alias("decided"))
        .select(
            "sagsart",
            F.year("decided").alias("decision_year"),
            F.datediff("decided", "opened").alias("days"),
        )
        .filter(days >= 0)
        .groupBy("sagsart", "decision_year", days)
        .count()
    )
    percentiles = F.percentile(days, [0.5, 0.9], case_count)
    return histogram.groupBy("sagsart", "decision_year").agg(
        F.sum(case_count).alias("cases"),
        (F.sum(days * case_count) / F.sum(case_count)).alias("mean_days"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
    )


def time_to_close(
    spark: SparkSession,
    source: Source,
    run_date: date = defaults.RUN_DATE,
    ages: Sequence[int] = (90, 180, 365, 730),
) -> DataFrame:
    """Estimate the share of cases still open at each age in days, per case type, to identify unusually old cases.

    Averaging over closed cases would be biased low because the slowest cases are still open, so this uses the
    Kaplan-Meier estimator with open cases treated as right-censored. The estimate is null for an age that no case
    of the type has reached, unless it has already dropped to zero. Cases without details or a valid opening date,
    and cases closed before they opened, are excluded.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        MeasureGroup(
            tables.cases.filter(day("sagsdato") >= MIN_VALID_DATE),
            opened=min_value(day("sagsdato")),
        ),
        MeasureGroup(
            tables.details,
            sagsart=min_value(normalize_or_null("sagsart")),
            is_open=any_row(lacks_closing_date() | (day("afslutningsdato") > run_date)),
            closed=max_value(day("afslutningsdato")),
        ),
    )
    days, is_open = F.col("days"), F.col("is_open")
    observation_end = F.when(is_open, run_date).otherwise(F.col("closed"))
    histogram = (
        facts.withColumn("days", F.datediff(observation_end, "opened"))
        .filter(days >= 0)
        .groupBy("sagsart", days)
        .agg(F.count("*").alias("cases"), F.count_if(~is_open).alias("closings"))
    )
    at_risk_count = F.sum("cases").over(
        Window.partitionBy("sagsart").orderBy(days.desc())
    )

    def estimate_survival(age: int) -> Column:
        survival = F.product(F.when(days <= age, F.col("stays_open")).otherwise(1))
        return F.when((F.max(days) >= age) | (survival == 0), survival).alias(
            f"open_after_{age}"
        )

    return (
        histogram.withColumn("stays_open", 1 - F.col("closings") / at_risk_count)
        .groupBy("sagsart")
        .agg(F.sum("cases").alias("cases"), *map(estimate_survival, ages))
    )


def activity_gaps(
    spark: SparkSession, source: Source, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute each case's active days and activity gaps before the run date, ignoring time registration.

    Tasks are deduplicated by case and start date, keeping the longest. This bounds each window
    partition by the number of distinct start dates, regardless of how many tasks the case has.
    """
    start_date = F.col("first")
    end_date = F.col("last")
    intervals = (
        CaseTables(spark, source)
        .tasks.filter(F.col(CASE_KEY).isNotNull() & ~is_time_registration())
        .select(
            CASE_KEY,
            day("startdato").alias("first"),
            F.least(day("afsluttetdato"), F.lit(run_date - timedelta(days=1))).alias(
                "last"
            ),
        )
        .filter(start_date <= end_date)
        .groupBy(CASE_KEY, start_date)
        .agg(F.max(end_date).alias("last"))
    )
    preceding_window = (
        Window.partitionBy(CASE_KEY)
        .orderBy(start_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.col("gap_days")
    gaps = (
        intervals.withColumn(
            "gap_start", F.date_add(F.max(end_date).over(preceding_window), 1)
        )
        .withColumn(
            "gap_days", F.greatest(F.datediff(start_date, "gap_start"), F.lit(0))
        )
        .withColumn("longest", F.max(gap_days).over(Window.partitionBy(CASE_KEY)))
    )
    is_longest = (gap_days > 0) & (gap_days == F.col("longest"))
    return gaps.groupBy(CASE_KEY).agg(
        (F.datediff(F.max(end_date), F.min(start_date)) + 1 - F.sum(gap_days)).alias(
            "covered_days"
        ),
        F.count_if(gap_days > 0).alias("gaps"),
        F.max(gap_days).alias("longest_gap_days"),
        F.min(F.when(is_longest, F.col("gap_start"))).alias("longest_gap_start"),
    )
