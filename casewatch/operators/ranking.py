"""Sorting, ranking and top-N operators that avoid moving a whole table or group into a single partition."""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casewatch.operators.ranges import (
    constant_array,
    compute_range_boundaries,
    with_range_number,
)
from casewatch.operators.skew import get_rows_per_slice, deterministic_salt
from casewatch.session import get_shuffle_partitions


def sort_by(df: DataFrame, sort_col: str) -> DataFrame:
    """Sort by one column in ascending order, nulls first.

    Ties are broken by a hash of the row, which also lets a frequent value span partitions.
    """
    row_hash = F.xxhash64(*[f"`{column}`" for column in df.columns])
    return (
        df.withColumns({"_content": row_hash, "_origin": F.spark_partition_id()})
        .orderBy(F.asc_nulls_first(sort_col), "_content", "_origin")
        .drop("_content", "_origin")
    )


def sort_with_rank(df: DataFrame, sort_col: str, rank_col: str) -> DataFrame:
    """Sort by one column, nulls first, and add a global rank with SQL `RANK` semantics.

    Values are range-partitioned into blocks: one for nulls, one per boundary value, and one per interval
    between boundaries. A row's rank is its rank within its block plus the row count of all earlier blocks.
    Rows in a single-value block all tie, so such a block is salted across as many partitions as it needs.
    The input is read three times (to sample, count and sort), so materialise it first if it is expensive.
    """
    value, block = F.col(sort_col), F.col("_block")
    boundaries = compute_range_boundaries(df, value)
    is_boundary = (
        F.get(constant_array(boundaries, df.schema[sort_col].dataType), block) == value
    )
    blocks = with_range_number(df, value, boundaries, "_block").withColumn(
        "_block",
        F.when(value.isNull(), 0)
        .when(is_boundary, 2 * block + 2)
        .otherwise(2 * block + 1),
    )
    block_counts = dict(blocks.groupBy(block).count().collect())
    sizes = [block_counts.get(index, 0) for index in range(2 * len(boundaries) + 2)]
    target_size = max(
        sum(sizes) / get_shuffle_partitions(df.sparkSession),
        get_rows_per_slice(df.sparkSession),
    )
    partition_counts = [
        1 if index % 2 else max(1, math.ceil(size / target_size))
        for index, size in enumerate(sizes)
    ]

    def get_for_block(values: Iterable[int]) -> Column:
        return F.get(constant_array(values, LongType()), block)

    partition_offset = get_for_block(accumulate(partition_counts, initial=0))
    rank_offset = get_for_block(accumulate(sizes, initial=0))
    return (
        blocks.withColumn(
            "_task",
            partition_offset.cast("int")
            + deterministic_salt(df, get_for_block(partition_counts)),
        )
        .repartitionById(sum(partition_counts), "_task")
        .withColumn(
            rank_col,
            rank_offset + F.rank().over(Window.partitionBy("_task").orderBy(value)),
        )
        .drop("_block", "_task")
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    *,
    position: str,
    population: str,
) -> DataFrame:
    """Return the top `n` rows per group, with their row number (`position`) and the group's row count (`population`).

    Each group is first salted into buckets that are ranked and counted separately. Only the top `n`
    rows of each bucket are shuffled to a single task for the final ranking.
    """
    salted_window = Window.partitionBy(group_col, "_slice")
    group_window = Window.partitionBy(group_col)
    candidates = (
        df.withColumn(
            "_slice", deterministic_salt(df, get_shuffle_partitions(df.sparkSession))
        )
        .withColumns(
            {
                "_place": F.row_number().over(salted_window.orderBy(*order_by)),
                "_rows": F.count("*").over(salted_window),
            }
        )
        .filter(F.col("_place") <= n)
    )
    return (
        candidates.withColumn(
            population,
            F.sum(F.when(F.col("_place") == 1, F.col("_rows"))).over(group_window),
        )
        .withColumn(position, F.row_number().over(group_window.orderBy(*order_by)))
        .filter(F.col(position) <= n)
        .drop("_slice", "_place", "_rows")
    )
