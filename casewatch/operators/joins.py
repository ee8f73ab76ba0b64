"""Skew-aware equi-joins that salt hot keys to spread them across tasks.

For each hot key, the side with more rows is salted and the other side's rows are replicated for
every salt value. Without hot keys these are plain joins. Adaptive query execution alone is not
enough: it cannot split a join whose other side comes from an aggregate, nor the right side of a left
join. No broadcast hints are used; Spark broadcasts a side when it has measured it as small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.sizing import will_be_broadcast
from casewatch.operators.skew import (
    HotKey,
    find_hot_keys,
    deterministic_salt,
    lookup_value,
)
from casewatch.session import materialize, staging

_SALT_COLUMN = "_slice"
_MATCHED_COLUMN = "_matched"
_LEFT, _RIGHT = 0, 1


def _salt_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence[HotKey], side: int | None
) -> DataFrame:
    """Salt the hot keys that are skewed on this side, and replicate all other hot keys for every salt value."""
    salted_keys = {
        hot_key.value: hot_key.slices for hot_key in hot_keys if hot_key.side == side
    }
    replicated_keys = {
        hot_key.value: hot_key.slices for hot_key in hot_keys if hot_key.side != side
    }
    salt = (
        F.coalesce(
            deterministic_salt(df, lookup_value(F.col(key), salted_keys)), F.lit(0)
        )
        if salted_keys
        else F.lit(0)
    )
    if not replicated_keys:
        return df.withColumn(_SALT_COLUMN, salt)
    all_salts = F.sequence(F.lit(0), lookup_value(F.col(key), replicated_keys) - 1)
    return df.withColumn(_SALT_COLUMN, F.explode(F.coalesce(all_salts, F.array(salt))))


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key. `how` is inner, left, left_semi or left_anti.

    Hot keys are detected in `df`. Pass `sampled` to use a DataFrame that has the same keys and is cheaper to read.
    """
    hot_keys = (
        []
        if will_be_broadcast(lookup_df)
        else find_hot_keys(key, df if sampled is None else sampled)
    )
    if not hot_keys:
        return df.join(lookup_df, key, how)
    return (
        _salt_hot_keys(df, key, hot_keys, _LEFT)
        .join(_salt_hot_keys(lookup_df, key, hot_keys, None), [key, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `keys_df`, preserving duplicates. Null keys never match."""
    return look_up(df, keys_df.select(key).distinct(), key, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or not in `keys_df`: the complement of `semi_join`."""
    return look_up(df, keys_df.select(key).distinct(), key, "left_anti").select(
        df.columns
    )


def pair_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables that may both have duplicate keys (many-to-many)."""
    left, right = (side.filter(F.col(key).isNotNull()) for side in (left, right))
    hot_keys = (
        []
        if will_be_broadcast(left) or will_be_broadcast(right)
        else find_hot_keys(key, left, right)
    )
    if not hot_keys:
        return left.join(right, key)
    return (
        _salt_hot_keys(left, key, hot_keys, _LEFT)
        .join(_salt_hot_keys(right, key, hot_keys, _RIGHT), [key, _SALT_COLUMN])
        .drop(_SALT_COLUMN)
    )


def join_for_members(
    left: DataFrame, right: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Compute `pair_rows` for the keys in `keys_df`, a table with one row per key, and add its columns.

    `keys_df` is materialised first so that Spark knows its size. If it can be broadcast,
    non-matching rows of both tables are dropped before the shuffle.
    """
    left, right = (side.filter(F.col(key).isNotNull()) for side in (left, right))
    if will_be_broadcast(right):
        return materialize(look_up(left, keys_df, key).join(right, key))
    with staging(keys_df.sparkSession) as stage:
        keys_df, hot_keys = stage(keys_df), find_hot_keys(key, left, right)
        # Filter before salting, so a key that is skewed on both sides is not replicated only to be discarded.
        hot_values = {hot_key.value for hot_key in hot_keys}
        excluded = hot_values - {
            row[key] for row in keys_df.filter(F.col(key).isin(hot_values)).collect()
        }
        left, right = (
            side.filter(~F.col(key).isin(excluded)) for side in (left, right)
        )
        hot_keys, join_keys = [
            hot_key for hot_key in hot_keys if hot_key.value not in excluded
        ], [key, _SALT_COLUMN]

        keys_df = _salt_hot_keys(keys_df, key, hot_keys, None)
        left = _salt_hot_keys(left, key, hot_keys, _LEFT).join(keys_df, join_keys)
        right = _salt_hot_keys(right, key, hot_keys, _RIGHT).join(
            keys_df, join_keys, "left_semi"
        )
        return materialize(left.join(right, join_keys).drop(_SALT_COLUMN))


def pair_or_keep_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer join two tables that may both have duplicate keys (many-to-many)."""
    right = right.filter(F.col(key).isNotNull())
    hot_keys = [] if will_be_broadcast(right) else find_hot_keys(key, left, right)
    if not hot_keys:
        return left.join(right, key, "left")
    joined = _salt_hot_keys(left, key, hot_keys, _LEFT).join(
        _salt_hot_keys(right, key, hot_keys, _RIGHT).withColumn(
            _MATCHED_COLUMN, F.lit(True)
        ),
        [key, _SALT_COLUMN],
        "left",
    )
    # A key salted on the right always has matches, so drop left replicas that landed in an empty salt bucket.
    is_replicated = lookup_value(
        F.col(key),
        {
            hot_key.value: hot_key.slices
            for hot_key in hot_keys
            if hot_key.side == _RIGHT
        },
    ).isNotNull()
    return joined.filter(F.col(_MATCHED_COLUMN).isNotNull() | ~is_replicated).drop(
        _SALT_COLUMN, _MATCHED_COLUMN
    )
