"""Usage, accuracy and coverage gaps of the exclusion rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.rules import (
    CASE_FIELDS,
    ExclusionRule,
    is_excluded,
    matching_rules,
    rule_ids,
    null_matching_rules,
)
from casewatch.functions.text import words
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    present,
    union_by_name,
    sum_or_zero,
)
from casewatch.operators.joins import look_up
from casewatch.plans.case_facts import (
    aggregate_by_case,
    review_facts,
    reviewed_as_noise,
)
from casewatch.sources.schemas import CASE_KEY, REVIEWS
from casewatch.sources.tables import CaseTables, Source


def exclusion_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the case rows each rule matches by value, by null, as the first match and as the only match.

    A rule with no matches is unused; one that is never the only match is redundant. Rows are pre-aggregated
    by match pattern, so only the few distinct patterns are exploded into one row per rule.
    """
    tables = CaseTables(spark, source)
    null_mask = [
        F.when(F.col(field).isNotNull(), "").alias(field) for field in CASE_FIELDS
    ]
    pattern_counts = tables.cases.groupBy(
        matching_rules(tables.rules).alias("matching"), *null_mask
    ).count()
    metric_flags = {
        "matched_rows": "by_text",
        "null_rows": "by_null",
        "first_hit_rows": "is_first",
        "sole_hit_rows": "alone",
    }
    return (
        union_by_name(
            _explode_rule_matches(pattern_counts, tables.rules, "count"),
            _create_rule_ids_df(spark, rule_ids(tables.rules)),
        )
        .filter(F.col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(
            *[
                sum_or_zero(F.when(F.col(flag), F.col("count"))).alias(name)
                for name, flag in metric_flags.items()
            ]
        )
    )


def exclusion_rule_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cases each rule helps exclude from the reports, split by review label (noise or real).

    A case is excluded when all its rows match a rule, and is attributed to every rule that matches one. Unprefixed
    counts cover text matches, `null_` counts cover matches on a null field, and `sole_` counts cover cases that would
    reappear without the rule. The row with a null `rule_id` holds non-excluded cases; its noise cases are false negatives.
    """
    tables = CaseTables(spark, source)
    is_noise = F.col("is_noise")
    case_rows = tables.cases.filter(F.col(CASE_KEY).isNotNull())
    cases = aggregate_by_case(
        MeasureGroup(
            case_rows, is_case=present(), passes=any_row(~is_excluded(tables.rules))
        ),
        review_facts(tables.read(REVIEWS)),
    )
    cases = cases.filter("is_case").select(
        CASE_KEY, "passes", reviewed_as_noise().alias("is_noise")
    )
    rule_matches = (
        _explode_rule_matches(
            case_rows.withColumn("matching", matching_rules(tables.rules)),
            tables.rules,
            CASE_KEY,
        )
        .groupBy(CASE_KEY, "rule_id")
        .agg(*[F.bool_or(flag).alias(flag) for flag in ("by_text", "by_null", "alone")])
    )
    has_no_rule = F.col("rule_id").isNull()
    attributed_cases = look_up(rule_matches, cases, CASE_KEY, sampled=case_rows).filter(
        F.col("passes") == has_no_rule
    )
    null_and_sole_counts = [
        F.count_if(F.col(flag) & has_label).alias(f"{prefix}_{label}_cases")
        for prefix, flag in (("null", "by_null"), ("sole", "alone"))
        for label, has_label in (("noise", is_noise), ("real", ~is_noise))
    ]
    return (
        union_by_name(
            attributed_cases,
            _create_rule_ids_df(
                spark, F.array_append(rule_ids(tables.rules), F.lit(None).cast("long"))
            ),
        )
        .groupBy("rule_id")
        .agg(
            *_review_counts(is_noise, F.col("passes") | F.col("by_text")),
            *null_and_sole_counts,
        )
    )


def _explode_rule_matches(
    df: DataFrame, rules: Sequence[ExclusionRule], passthrough_col: str
) -> DataFrame:
    """Explode `matching` and null-field matches into one row per rule. Unmatched rows get a null `rule_id`."""
    matched_rule_ids = F.concat("matching", null_matching_rules(rules))
    is_text_match = F.col("place") < F.col("matches")
    return (
        df.select(
            passthrough_col,
            F.size("matching").alias("matches"),
            matched_rule_ids.alias("hitting"),
        )
        .withColumns(
            {"first_rule_id": F.array_min("hitting"), "alone": F.size("hitting") == 1}
        )
        .select("*", F.posexplode_outer("hitting").alias("place", "rule_id"))
        .withColumns(
            {
                "by_text": is_text_match,
                "by_null": ~is_text_match,
                "is_first": F.col("rule_id") == F.col("first_rule_id"),
            }
        )
    )


def _create_rule_ids_df(spark: SparkSession, ids: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.explode(ids).alias("rule_id"))


def missed_noise_words(
    spark: SparkSession,
    source: Source,
    min_cases: int = 2,
    min_noise_share: float = 0.8,
) -> DataFrame:
    """Return title words that indicate noise among non-excluded cases, as candidates for new rules.

    `unreviewed_cases` counts the additional cases that contain the word but have no review label.
    """
    tables = CaseTables(spark, source)
    titles = tables.cases.filter(
        F.col(CASE_KEY).isNotNull() & ~is_excluded(tables.rules)
    ).select(CASE_KEY, "titel")
    labels = aggregate_by_case(review_facts(tables.read(REVIEWS))).select(
        CASE_KEY, reviewed_as_noise().alias("is_noise")
    )
    return (
        look_up(titles, labels, CASE_KEY, "left")
        .select(CASE_KEY, "is_noise", F.explode(words("titel")).alias("word"))
        .distinct()
        .groupBy("word")
        .agg(*_review_counts(F.col("is_noise")))
        .filter(
            (F.col("noise_cases") >= min_cases)
            & (F.col("noise_share") >= min_noise_share)
        )
    )


def _review_counts(is_noise: Column, condition: Column | bool = True) -> list[Column]:
    noise_count = F.count_if(is_noise & condition)
    real_count = F.count_if(~is_noise & condition)
    return [
        noise_count.alias("noise_cases"),
        real_count.alias("real_cases"),
        F.count_if(is_noise.isNull() & condition).alias("unreviewed_cases"),
        F.try_divide(noise_count, noise_count + real_count).alias("noise_share"),
    ]
