"""Apply a change data capture (CDC) feed to a table, tolerating duplicate and out-of-order delivery.

A tracked table has three metadata columns from the change that wrote each row, and keeps deletes
as tombstones. This prevents a late-arriving change from overwriting a newer one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casewatch.operators.joins import anti_join
from casewatch.operators.pruning import key_pushdown_predicate

_TRACKING_FIELDS = [
    StructField("change_id", LongType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("is_deleted", BooleanType()),
]
TRACKING_COLUMNS = tuple(field.name for field in _TRACKING_FIELDS)


def tracked_schema(schema: StructType) -> StructType:
    return StructType([*schema, *_TRACKING_FIELDS])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by `order_by`. Uses an aggregate so that older rows are dropped map-side."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(df.columns)


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, breaking ties by the highest `change_id`."""
    return latest_per_key(changes, [key], ["changed_at", "change_id"])


def with_tracking_columns(snapshot: DataFrame) -> DataFrame:
    """Add tracking columns to a snapshot. Its rows are treated as older than any change."""
    return snapshot.withColumns(
        {
            "change_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "is_deleted": F.lit(False),
        }
    )


def apply_changes(tracked: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert changes into a tracked table, replacing all rows of each changed key with its latest change."""
    changes = changes.select(tracked.columns)
    # Only snapshot rows can have duplicate keys, so rows written by a change need no skew handling.
    prior_changes = tracked.filter(F.col("change_id").isNotNull()).join(
        changes.select(key).distinct(), key, "left_semi"
    )
    return anti_join(tracked, changes, key).unionByName(
        get_latest_changes(changes.unionByName(prior_changes), key)
    )


def drop_deleted_rows(tracked: DataFrame) -> DataFrame:
    return tracked.filter(~F.col("is_deleted"))


def filter_new_rows(
    df: DataFrame, existing: DataFrame, sequence_col: str, *extra_keys: str
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing`.

    Parquet statistics limit the scan to sequence numbers near those in `df`. Note that `df` is read multiple times.
    """
    keys = [sequence_col, *extra_keys]
    existing_keys = (
        existing.filter(key_pushdown_predicate(df, sequence_col))
        .select(*keys)
        .join(df, keys, "left_semi")
    )
    return df.join(existing_keys, keys, "left_anti")


def deduplicate_changes(
    changes: DataFrame, existing: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop duplicate changes and those already in `existing`. Duplicates within a partition are dropped map-side."""
    return filter_new_rows(stage(changes.distinct()), existing, "change_id")
