"""Skew-aware window functions, partitioned by key and ordered by time.

A hot key is range-partitioned into time blocks. The window runs within each block, and a one-row
summary per block carries state across block boundaries. Any other key is a single block; if there
are no hot keys, the summaries are empty and Spark prunes them from the plan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casewatch.functions.dates import period_index
from casewatch.operators.ranges import compute_range_boundaries, with_range_number
from casewatch.operators.skew import find_hot_keys


@dataclass(frozen=True)
class Scan:
    """A window function in four steps: evaluate within a block, summarise it, evaluate across blocks, and combine."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> Scan:
    """Get the value from the key's previous row. It must not be null, so wrap nullable values in a struct."""
    return Scan(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda time: F.max_by(value, time),
        across=lambda last, window: F.lag(last).over(window),
        combine=F.coalesce,
    )


def lead(value: Column) -> Scan:
    """Get the value from the key's next row. It must not be null."""
    return Scan(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda time: F.min_by(value, time),
        across=lambda first, window: F.lead(first).over(window),
        combine=F.coalesce,
    )


def running_count(condition: Column) -> Scan:
    """Count the key's rows that satisfy the condition, up to and including the current row."""
    return Scan(
        inside=lambda window: F.count_if(condition).over(window),
        summary=lambda _: F.count_if(condition),
        across=lambda count, window: F.sum(count).over(window) - count,
        combine=lambda local_count, offset: local_count + F.coalesce(offset, F.lit(0)),
    )


class Timeline:
    """Evaluates scans per key in time order. Keys must be non-null, and time plus `ties` must be unique per key."""

    def __init__(
        self, source: DataFrame, key: str, time_col: str, ties: Sequence[str] = ()
    ):
        """Sample `source` once for hot keys. `scan` accepts any DataFrame derived from it."""
        self._key = key
        self._time = F.struct(time_col, *ties) if ties else F.col(time_col)
        hot_values = [hot_key.value for hot_key in find_hot_keys(key, source)]
        self._is_hot = F.col(key).isin(hot_values) if hot_values else F.lit(False)
        self._second = F.when(
            self._is_hot, period_index(F.col(time_col), timedelta(seconds=1))
        )
        self._cuts = (
            compute_range_boundaries(source, self._second) if hot_values else []
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan."""
        block_keys = [self._key, "_block"]
        blocks = with_range_number(df, self._second, self._cuts, "_block")
        block_window = Window.partitionBy(*block_keys).orderBy(self._time)
        key_window = Window.partitionBy(self._key).orderBy("_block")
        summaries = (
            blocks.filter(self._is_hot)
            .groupBy(*block_keys)
            .agg(
                *[scan.summary(self._time).alias(name) for name, scan in scans.items()]
            )
            .select(
                *block_keys,
                *[
                    scan.across(F.col(name), key_window).alias(f"_{name}")
                    for name, scan in scans.items()
                ],
            )
        )
        return (
            blocks.withColumns(
                {name: scan.inside(block_window) for name, scan in scans.items()}
            )
            .join(summaries, block_keys, "left")
            .select(
                *df.columns,
                *[
                    scan.combine(F.col(name), F.col(f"_{name}")).alias(name)
                    for name, scan in scans.items()
                ],
            )
        )
