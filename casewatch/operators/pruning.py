"""Data-skipping filters that limit the scan of a large, key-sorted table to the keys in a batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from casewatch.operators.joins import semi_join

# Parquet checks every range against each page's statistics, so keep the number of ranges small.
MAX_RANGES = 128


def key_pushdown_predicate(batch: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that matches every key in the batch, possibly with false positives.

    Integer keys are bucketed into ranges that skip wide gaps, so one old outlier does not force a scan of all later
    keys. Other keys are listed individually if few, and not filtered if many: strings spread too evenly for ranges.
    """
    keys = batch.select(key).dropna()
    key_col = F.col(key)
    if isinstance(batch.schema[key].dataType, IntegralType):
        min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return F.lit(False)
        bucket = F.floor(
            (key_col.cast("double") - min_key)
            / float(max_key - min_key + 1)
            * MAX_RANGES
        )
        ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return _any_of(
            [
                F.expr(f"`{key}` >= {low} AND `{key}` <= {high}")
                for _, low, high in ranges
            ]
        )
    key_values = [row[key] for row in keys.distinct().take(MAX_RANGES + 1)]
    return (
        F.lit(True)
        if len(key_values) > MAX_RANGES
        else _any_of([key_col == value for value in key_values])
    )


def make_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a stored table to exactly the keys in the batch."""
    predicate = key_pushdown_predicate(batch, key)
    return lambda df: semi_join(df.filter(predicate), batch, key)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the optimiser's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
