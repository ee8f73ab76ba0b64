"""Naive Bayes classifier that stores its model as a DataFrame, so it scales to many classes and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.operators.fold import union_by_name
from casewatch.operators.joins import look_up, pair_rows
from casewatch.session import materialize, staging

# Smoothing weight of the per-class term frequencies. The corpus-wide frequencies get the remainder.
CLASS_INTERPOLATION_WEIGHT = 0.7


def with_prediction(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Add `predicted`, the most likely class given a row's `terms`, or null if no row has `is_training` set.

    With Jelinek-Mercer smoothing, a term contributes nothing to a class it never occurred with, so each row is
    scored only for the classes of its terms and the majority class. Ties go to the smallest label.
    """
    training = df.filter("is_training")
    with staging(df.sparkSession) as stage:
        class_stats = stage(
            training.groupBy(label_col).agg(
                F.count("*").alias("rows"), F.sum(F.size("terms")).alias("all")
            )
        )
        most_common = F.min_by(label_col, F.struct(-F.col("rows"), label_col))
        majority_class, total_terms = class_stats.agg(most_common, F.sum("all")).first()
        if majority_class is None:
            return df.withColumn(
                "predicted", F.lit(None).cast(df.schema[label_col].dataType)
            )

        counts = stage(
            training.select(label_col, F.explode("terms").alias("term"))
            .groupBy(label_col, "term")
            .count()
        )
        corpus_freqs = counts.groupBy("term").agg(
            (F.sum("count") / total_terms).alias("overall")
        )
        lift = (
            CLASS_INTERPOLATION_WEIGHT
            / (1 - CLASS_INTERPOLATION_WEIGHT)
            * F.col("count")
            / F.col("all")
            / F.col("overall")
        )
        weights = look_up(
            look_up(counts, corpus_freqs, "term"),
            class_stats,
            label_col,
            sampled=counts,
        )
        weights = stage(
            weights.select(
                "term", label_col, _to_fixed_point(F.log1p(lift)).alias("points")
            )
        )

        term_scores = pair_rows(
            df.select(key, F.explode("terms").alias("term")), weights, "term"
        )
        fallback = df.select(
            key, F.lit(majority_class).alias(label_col), F.lit(0).alias("points")
        )
        scores = (
            union_by_name(term_scores, fallback)
            .groupBy(key, label_col)
            .agg(F.sum("points").alias("points"))
        )
        best_class = F.min_by(
            label_col,
            F.struct(-F.col("points") - _to_fixed_point(F.log("rows")), label_col),
        )
        predictions = (
            look_up(scores, class_stats, label_col)
            .groupBy(key)
            .agg(best_class.alias("predicted"))
        )
        return materialize(df.join(predictions, key))


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to a fixed-point integer so that sums do not depend on row order."""
    return F.round(log_value * 1e6).cast("long")
