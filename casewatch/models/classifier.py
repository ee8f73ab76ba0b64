"""Logistic regression shared by the binary classification models.

The input has one row per case, with `terms` and `is_training`. Only rows where `is_training` is true are used to fit.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.models.features import TERM_HASH_SPACE

TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1


def with_probability(
    cases_df: DataFrame, label_column: str, shrinkage: float
) -> DataFrame:
    """Add `chance`, the probability that the outcome is true. It is one half where there is nothing to learn from.

    `shrinkage` weighs the prior against one training case, so it matters less as the data grows.
    """
    cases_df = cases_df.withColumn(
        "_terms", F.array_append(F.col("terms").cast("array<string>"), "any")
    )
    train_df = cases_df.filter("is_training").withColumn(
        "_label", F.col(label_column).cast("double")
    )
    count, positive_rate = train_df.agg(F.count("*"), F.avg("_label")).first()
    if not count or positive_rate in (0, 1):
        return cases_df.withColumn("chance", F.lit(positive_rate if count else 0.5))

    # Terms are hashed into a fixed range. Size the vocabulary so that every observed hash gets a weight.
    vectorizer = CountVectorizer(
        inputCol="_terms", outputCol="features", vocabSize=TERM_HASH_SPACE + 1
    ).fit(train_df)
    regression = LogisticRegression(
        labelCol="_label",
        regParam=shrinkage / count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(vectorizer.transform(train_df))
    # Clear the training summary: it pulls the SparkSession into every scoring task's closure, and a
    # session that has counted rows with an Observation cannot be serialised.
    model._java_obj.setSummary(cases_df.sparkSession._jvm.scala.Option.empty())
    return model.transform(vectorizer.transform(cases_df)).withColumn(
        "chance", vector_to_array("probability")[1]
    )
