"""Range partitioning into similarly sized ranges whose boundaries are stable across passes.

`repartitionByRange` resamples its boundaries on every run. Operators that count rows per range in
one pass and use the counts in the next need fixed boundaries.
"""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from casewatch.operators.skew import get_rows_per_slice
from casewatch.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 20


def constant_array(values: Iterable, element_type: DataType) -> Column:
    """Build an array literal of any length via JSON. `lit` would make several JVM calls per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def compute_range_boundaries(
    df: DataFrame, value: Column, rows_per_range: int | None = None
) -> list:
    """Return sorted sample quantiles, at most about one per shuffle partition. Frequent values become boundaries.

    For wide rows, set `rows_per_range` lower than the session's rows-per-slice setting.
    """
    spark = df.sparkSession
    values = df.select(value.alias("value")).dropna()
    row_count = values.count()
    num_ranges = min(
        math.ceil(row_count / (rows_per_range or get_rows_per_slice(spark))),
        get_shuffle_partitions(spark),
    )
    if num_ranges < 2:
        return []
    sample = values.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    sorted_values = sorted(row.value for row in sample.collect())
    return sorted(set(sorted_values[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def with_range_number(
    df: DataFrame, value: Column, boundaries: Sequence, output_col: str
) -> DataFrame:
    """Add the range index: the number of boundaries below the value, found by binary search; 0 for null."""
    boundary_array = constant_array(boundaries, df.select(value).schema[0].dataType)
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        probe = index + 2**power
        df = df.withColumn(
            output_col,
            F.when(F.try_element_at(boundary_array, probe) < value, probe).otherwise(
                index
            ),
        )
    return df
