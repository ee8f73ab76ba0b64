"""Salting to prevent data skew from heavily duplicated rows.

The operators partition by id and text, so rows that match on both land in the same partition. When there are too
many of them for one task, they form a hot key and are salted by row position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.columns import column
from casewatch.operators.skew import find_hot_keys, lookup_value
from casewatch.session import materialize


class HotKeyGroups:
    """The hot keys in `rows`, which is `docs` with temporary columns added. `key_hash` is a hash of id and text.

    Texts are read only if the ids alone are skewed, so a table with unique ids costs one scan of the id column.
    """

    def __init__(
        self, docs: DataFrame, id_column: str, rows: DataFrame, key_hash: Column
    ):
        hot_ids = find_hot_keys(
            "id", docs.select(F.xxhash64(column(id_column)).alias("id"))
        )
        hot_keys = (
            find_hot_keys("mark", rows.select(key_hash.alias("mark")))
            if hot_ids
            else []
        )
        self.marks = sorted(key.value for key in hot_keys)
        self._rows = rows
        self._parts = lookup_value(
            key_hash, {key.value: key.slices for key in hot_keys}
        )

    def dealt(self, num_salts: int | None = None) -> DataFrame:
        """Add the salt column `part`: 1 to `num_salts` for hot keys (by default, as many as needed), otherwise 0.

        Row positions can change between evaluations, so salted rows are materialized.
        """
        if not self.marks:
            return self._rows.withColumn("part", F.lit(0))
        salts_per_key = F.when(self._parts.isNotNull(), num_salts or self._parts)
        salt = F.pmod(F.hash(F.monotonically_increasing_id()), salts_per_key) + 1
        return materialize(self._rows.withColumn("part", F.coalesce(salt, F.lit(0))))

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Deduplicate the hot keys in `rows`, which must hold only id and text. Duplicates are dropped map-side."""
        if not self.marks:
            return rows
        return rows.filter(self._parts.isNull()).union(
            rows.filter(self._parts.isNotNull()).distinct()
        )

    def look_up(
        self, salted_df: DataFrame, lookup_df: DataFrame, key: str
    ) -> DataFrame:
        """Left-join salted rows to a lookup table with one row per key, replicating hot-key rows for every salt."""
        if not self.marks:
            return salted_df.join(lookup_df, key, "left")
        all_salts = F.coalesce(F.sequence(F.lit(1), self._parts), F.array(F.lit(0)))
        return salted_df.join(
            lookup_df.withColumn("part", F.explode(all_salts)), [key, "part"], "left"
        )
