"""Detect and salt hot keys, which have too many rows for one task.

The estimates come from a sample and only affect partitioning, never results.
"""

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from casewatch.operators.fold import union_by_name
from casewatch.operators.sizing import count_input_files
from casewatch.session import get_shuffle_partitions

ROWS_PER_SLICE_SETTING = "spark.casewatch.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 25_000
_SAMPLED_ROWS_PER_SLICE = 100
# Salt buckets (slices) are hash-partitioned, so the load is only balanced if each task gets many of them.
_MAX_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class HotKey:
    """A skewed key value, the number of salt buckets it needs, and the index of the input with most of its rows."""

    value: Hashable
    slices: int
    side: int


def get_rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def find_hot_keys(key: str, *dfs: DataFrame) -> list[HotKey]:
    """Return the key values, including null, whose estimated join output exceeds one salt bucket.

    If very many keys are that large, the bucket size grows to 1/16 of their average row count per task.
    This leaves fewer than 16 hot keys per shuffle partition, and no other key can overload a task.
    """
    spark = dfs[0].sparkSession
    min_bucket_size = get_rows_per_slice(spark)
    max_buckets = _MAX_SLICES_PER_TASK * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / min_bucket_size)
    sampled = union_by_name(
        *[
            df.select(key, F.lit(i).alias("side")).sample(fraction, i)
            for i, df in enumerate(dfs)
        ]
    )
    # A key sampled once most likely has one row, so only additional occurrences are scaled up.
    sizes = [
        F.greatest(F.count_if(F.col("side") == i) - 1, F.lit(0)) / fraction + 1
        for i in range(len(dfs))
    ]
    candidates = (
        sampled.groupBy(key)
        .agg(math.prod(sizes).alias("weight"), F.array(*sizes).alias("sizes"))
        .filter(F.col("weight") > min_bucket_size)
    )
    top_keys, bucket_size = (
        candidates.orderBy(F.desc("weight")).take(max_buckets),
        min_bucket_size,
    )
    if len(top_keys) == max_buckets:
        bucket_size = candidates.agg(F.sum("weight")).first()[0] / max_buckets
    return [
        HotKey(
            value,
            math.ceil(min(join_size / bucket_size, max(side_sizes), max_buckets)),
            side_sizes.index(max(side_sizes)),
        )
        for value, join_size, side_sizes in top_keys
        if join_size > bucket_size
    ]


def deterministic_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt value for each row. Unlike `rand()`, it is stable across task retries.

    File scans have a fixed row order, so they are salted by position, which spreads even exact duplicates.
    Row order after a shuffle is nondeterministic, so other inputs are salted by row content and partition ID.
    """
    hashable_cols = [
        f"`{field.name}`" for field in df.schema if _is_hashable(field.dataType)
    ]
    hash_inputs = (
        [F.monotonically_increasing_id()] if count_input_files(df) else hashable_cols
    )
    return F.pmod(
        F.hash(*hash_inputs).cast("long") + F.spark_partition_id(), F.lit(num_buckets)
    ).cast("int")


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def lookup_value(key: Column, mapping: Mapping[Hashable, int]) -> Column:
    """Look up a key in a small mapping, which may have a None key. Return null for missing keys."""
    null_case = F.when(key.isNull(), F.lit(mapping.get(None)).cast("int"))
    non_null_entries = {k: v for k, v in mapping.items() if k is not None}
    if not non_null_entries:
        return null_case
    map_col = F.map_from_arrays(
        F.lit(list(non_null_entries)), F.lit(list(non_null_entries.values()))
    )
    return null_case.when(
        key.isin(list(non_null_entries)), F.try_element_at(map_col, key)
    )
