"""Assign global row numbers without a single-partition window over the whole table."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casewatch.operators.ranges import (
    constant_array,
    compute_range_boundaries,
    with_range_number,
)
from casewatch.session import staging

DOCUMENTS_PER_RANGE = 100


def compute_range_bounds(keys: DataFrame) -> list[dict]:
    """Return bounds that split the struct column `key` into similarly sized ranges, at most one per shuffle partition."""
    return [
        bound.asDict()
        for bound in compute_range_boundaries(keys, F.col("key"), DOCUMENTS_PER_RANGE)
    ]


def with_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based `row_number` ordered by the struct column `key`, and return the result with its row count.

    A row's number is its position within its key range plus the total size of all preceding ranges. The
    numbering does not depend on the choice of range bounds.
    """
    with staging(df.sparkSession) as stage:
        keys = stage(df.select("key"))
        bounds = compute_range_bounds(keys)
        range_counts = dict(
            with_range_number(keys, F.col("key"), bounds, "range")
            .groupBy("range")
            .count()
            .collect()
        )
    sizes = [range_counts.get(range_id, 0) for range_id in range(len(bounds) + 1)]
    offset = F.get(
        constant_array(accumulate(sizes, initial=0), LongType()), F.col("range")
    )
    numbered = (
        with_range_number(df, F.col("key"), bounds, "range")
        .repartitionById(len(sizes), "range")
        .withColumn(
            "row_number",
            offset
            + F.row_number().over(Window.partitionBy("range").orderBy("key"))
            - 1,
        )
    )
    return numbered.drop("range"), sum(sizes)
