"""Feature extraction: convert a case's text fields into a set of terms.

Terms are hashed into a fixed range (the hashing trick), which bounds the set size regardless of row or word count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.operators.fold import MeasureGroup, Measure, distinct_values

TERM_HASH_SPACE = 2**20


def term_facts(
    df: DataFrame, texts: Mapping[str, Column], **measures: Measure
) -> MeasureGroup:
    """Build a measure group whose `terms` measure collects the distinct hashed terms across a case's rows.

    `texts` maps each kind of term to an array column. The kind is hashed with the text, and an empty array
    also yields a term. Rows are exploded once per term, so additional measures must not count rows.
    """
    texts_by_kind = F.map_from_arrays(F.lit(list(texts)), F.array(*texts.values()))
    exploded = df.select(
        "*", F.explode(texts_by_kind).alias("kind", "texts")
    ).withColumn("text", F.explode_outer("texts"))
    return MeasureGroup(
        exploded,
        terms=distinct_values(F.pmod(F.hash("kind", "text"), F.lit(TERM_HASH_SPACE))),
        **measures
    )
