"""Predict a case's type from its title, to impute missing types and flag likely mislabelled ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.functions.dates import day
from casewatch.functions.text import normalize_or_null, words
from casewatch.models.features import term_facts
from casewatch.models.naive_bayes import with_prediction
from casewatch.operators.fold import MeasureGroup, max_value, present, min_value
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.session import materialize
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source


def case_type_inference(
    spark: SparkSession, source: Source, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each case's known type (if its detail rows agree on one) and the type predicted from its title.

    The model is trained on cases opened more than a year before the run date.
    """
    tables = CaseTables(spark, source)
    case_type = normalize_or_null("sagsart")
    facts_df = aggregate_by_case(
        term_facts(
            tables.cases,
            {"title": words("titel")},
            is_case=present(),
            opened=min_value(day("sagsdato")),
        ),
        MeasureGroup(
            tables.details,
            first_type=min_value(case_type),
            last_type=max_value(case_type),
        ),
    )
    known_type = F.when(F.col("first_type") == F.col("last_type"), F.col("first_type"))
    is_training = known_type.isNotNull() & (
        F.col("opened") < F.add_months(F.lit(run_date), -12)
    ).eqNullSafe(True)
    cases_df = facts_df.filter("is_case").select(
        CASE_KEY,
        known_type.alias("known_type"),
        is_training.alias("is_training"),
        "terms",
    )
    predictions_df = with_prediction(materialize(cases_df), CASE_KEY, "known_type")
    return predictions_df.select(
        CASE_KEY,
        "known_type",
        "is_training",
        F.col("predicted").alias("predicted_type"),
    )
