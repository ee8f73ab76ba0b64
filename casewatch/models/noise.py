"""Score cases as test, template or admin noise, to catch what the exclusion rules miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.text import words
from casewatch.models.classifier import with_probability
from casewatch.models.features import term_facts
from casewatch.operators.fold import present
from casewatch.plans.case_facts import (
    aggregate_by_case,
    review_facts,
    reviewed_as_noise,
)
from casewatch.session import materialize
from casewatch.sources.schemas import CASE_KEY, REVIEWS
from casewatch.sources.tables import CaseTables, Source

# Hold out a quarter of the labelled cases for evaluation, selected by the last digit of the case key.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def noise_case_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each case's probability of being noise, training on tokens from reviewed cases' numbers and titles.

    A case's label comes from its latest review.
    """
    tables = CaseTables(spark, source)
    facts = aggregate_by_case(
        term_facts(
            tables.cases,
            {"title": words("titel"), "number": words("sagsnummer")},
            is_case=present(),
        ),
        review_facts(tables.read(REVIEWS)),
    )
    label = reviewed_as_noise()
    is_training = label.isNotNull() & ~F.substring(CASE_KEY, -1, 1).isin(
        *HELD_OUT_DIGITS
    )
    cases = facts.filter("is_case").select(
        CASE_KEY, label.alias("label"), is_training.alias("is_training"), "terms"
    )
    scored = with_probability(materialize(cases), "label", shrinkage=1)
    return scored.select(
        CASE_KEY, "label", "is_training", F.col("chance").alias("score")
    )
