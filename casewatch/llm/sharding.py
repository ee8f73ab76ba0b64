"""A reproducible shuffle into shards of equal row counts, in built-in functions only.

The rows are numbered in the order of their ids, and a Feistel network with cycle walking permutes the
numbers (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). Shard and slot follow from the
permuted number by division, so they depend only on the rows and the seed, never on how the table is stored.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch import files
from casewatch.llm.columns import bind, stash_columns, document_key, restore_columns
from casewatch.llm.crowds import HotKeyGroups
from casewatch.llm.ordering import with_row_numbers

FEISTEL_ROUNDS = 6


def permute(number: Column, count: int, seed: int = 0) -> Column:
    """Where a pseudo-random permutation of 0 to `count` - 1 sends a number.

    The network permutes the smallest square that holds `count` numbers, and a result beyond them is fed in
    again. A walk visits each surplus number at most once, which bounds it without cutting any short.
    """
    side = math.isqrt(max(count - 1, 0)) + 1
    width = F.lit(side).cast("long")

    def mix(halves: Column, step: Column) -> Column:
        noise = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), step.cast("long"), halves["right"]),
            width,
        )
        return F.struct(
            halves["right"].alias("left"),
            ((halves["left"] + noise) % width).alias("right"),
        )

    def encipher(value: Column) -> Column:
        halves = F.struct(
            _integer_divide(value, width).alias("left"), (value % width).alias("right")
        )
        steps = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
        return F.aggregate(
            steps, halves, mix, lambda mixed: mixed["left"] * width + mixed["right"]
        )

    def walk(first: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.when(first < count, 0).otherwise(side * side - count)
        )
        return F.aggregate(
            steps,
            first,
            lambda value, _: F.when(value < count, value).otherwise(encipher(value)),
        )

    return bind(encipher(number.cast("long")), walk)


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Add each row's `shard` and `slot`. Row counts differ by one at most, and slots run from 0 without gaps.

    Every row gets a slot of its own, whatever its text. Null ids are numbered last, and rows that share an
    id go by the hash of their text; rows equal in both are interchangeable. An empty table gives an empty
    one. A column named like a result is replaced; all others pass through, nulls included.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = stash_columns(docs, key=document_key(docs, id_column, text_column))
    rows = HotKeyGroups(docs, id_column, rows, F.xxhash64("key")).dealt()
    numbered, count = with_row_numbers(
        rows.withColumn("key", F.struct("key.*", "part"))
    )
    shuffled = numbered.withColumn(
        "position", permute(F.col("row_number"), count, seed)
    )
    position = F.col("position")
    return restore_columns(
        shuffled,
        docs,
        shard=(position % shards).cast("int"),
        slot=_integer_divide(position, F.lit(shards)),
    )


def write_shards(assigned: DataFrame, folder: files.Location) -> None:
    """Write the result of `assign_shards` to a new folder, with a subfolder `shard=<n>` for each shard.

    A large shard is written by many tasks. Its files, read in the order of their part numbers, give its slots in order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    files.writer_with_success_marker(ordered).partitionBy("shard").parquet(
        files.child(folder)
    )


def _integer_divide(value: Column, divisor: Column) -> Column:
    return F.call_function("div", value, divisor)
