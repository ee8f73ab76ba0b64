"""Aggregate several tables into one row per key, with one shuffle and no join.

Most case-level checks test whether any, or all, of a case's rows in a few tables meet a condition.
Joining the tables would fan out on duplicate keys and send all rows of a skewed key to one task.
The tables are unioned and aggregated instead: map-side partial aggregation emits one row per
key before the shuffle, so a key that holds a third of the data costs no more than any other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A row-level expression and the aggregate function applied to it."""

    value: Column
    aggregate: Callable[[str], Column]


def any_row(condition: Column) -> Measure:
    """Return a measure that is true if any row meets the condition; false for a key with no rows."""
    return Measure(
        condition, lambda col_name: F.coalesce(F.bool_or(col_name), F.lit(False))
    )


def present() -> Measure:
    return any_row(F.lit(True))


def min_value(value: Column) -> Measure:
    return Measure(value, F.min)


def max_value(value: Column) -> Measure:
    return Measure(value, F.max)


def total(value: Column) -> Measure:
    """Return a measure that sums numbers or counts true values; 0 for a key with no rows."""
    return Measure(value.cast("long"), sum_or_zero)


def distinct_values(value: Column) -> Measure:
    """Return a measure that collects the distinct non-null values in ascending order."""
    return Measure(value, lambda col_name: F.sort_array(F.collect_set(col_name)))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


class MeasureGroup:
    """Named measures to compute over a single DataFrame."""

    def __init__(self, rows: DataFrame, /, **measures: Measure):
        self.rows = rows
        self.measures = measures


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(key: str, *groups: MeasureGroup) -> DataFrame:
    """Return one row per non-null key found in any measure group, with a column per measure.

    Measures that share a name across groups are aggregated together.
    """
    projected_dfs = [
        group.rows.select(
            key,
            *[measure.value.alias(name) for name, measure in group.measures.items()],
        )
        for group in groups
    ]
    measures = {
        name: measure for group in groups for name, measure in group.measures.items()
    }
    return (
        union_by_name(*projected_dfs)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *[measure.aggregate(name).alias(name) for name, measure in measures.items()]
        )
    )
