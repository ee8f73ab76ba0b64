"""Predict, at filing time, the risk that a case will still be open a year later."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.functions.dates import day
from casewatch.functions.predicates import caseworker, lacks_closing_date
from casewatch.functions.text import normalize_or_null, words
from casewatch.models.classifier import with_probability
from casewatch.models.features import term_facts
from casewatch.operators.fold import any_row, max_value, present, min_value
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.session import materialize
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

STALLED_AFTER_DAYS = 365


def stall_risk_scores(
    spark: SparkSession, source: Source, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Predict each dated case's probability of stalling from its title, type and caseworker.

    Labels are known for cases opened over a year before the run date. The model trains on cases
    opened over two years before it, leaving the following year as a holdout set for evaluation.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        term_facts(
            tables.cases,
            {"title": words("titel"), "caseworker": F.array(caseworker())},
            opened=min_value(day("sagsdato")),
        ),
        term_facts(
            tables.details,
            {"case_type": F.array(normalize_or_null("sagsart"))},
            has_detail=present(),
            has_open_detail=any_row(lacks_closing_date()),
            closed=max_value(day("afslutningsdato")),
        ),
    )
    opened = F.col("opened")
    is_stalled = F.col("has_open_detail") | (
        F.datediff("closed", opened) > STALLED_AFTER_DAYS
    )
    cases = facts.filter(opened.isNotNull() & F.col("has_detail")).select(
        CASE_KEY,
        opened,
        (opened < F.add_months(F.lit(run_date), -24)).alias("is_training"),
        F.when(opened < F.add_months(F.lit(run_date), -12), is_stalled).alias(
            "stalled"
        ),
        "terms",
    )
    # Use strong regularisation, since no single word determines whether a case stalls.
    scored = with_probability(materialize(cases), "stalled", shrinkage=8)
    return scored.select(
        CASE_KEY, opened, "is_training", "stalled", F.col("chance").alias("risk")
    )
