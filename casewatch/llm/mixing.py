"""Mixing sources to target weights with exact budgets, in built-in functions only.

Each source's documents are put in a hash-random order and taken until its budget is spent, going round
again if the budget exceeds the source. The running totals come from two levels, ranges of the hash and
documents within a range, so no source has to fit in one task. A token here is a run of characters other
than ASCII white space.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from casewatch.llm.columns import (
    stash_columns,
    column,
    indices,
    restore_columns,
    text_or_empty,
)
from casewatch.llm.crowds import HotKeyGroups
from casewatch.operators.ranges import constant_array, with_range_number
from casewatch.operators.ranking import sort_with_rank
from casewatch.session import materialize, get_shuffle_partitions

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_TOKEN_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RANGES_PER_TASK = 8

# Takes one row per `source` with its `source_size`, and adds `weight`.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weights by the name of the source, where None names the null source."""
    _validate_weights([*weights.values(), default])

    def weigh(sources: DataFrame) -> DataFrame:
        given = [(name, float(weight)) for name, weight in weights.items()]
        named = sources.sparkSession.createDataFrame(
            given, "name string, weight double"
        )
        joined = sources.join(named, F.col("source").eqNullSafe(F.col("name")), "left")
        return joined.drop("name").fillna(float(default), "weight")

    return weigh


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Deal the weights out in turn to the sources in code-point order, with the null source last."""
    _validate_weights(cycle)

    def weigh(sources: DataFrame) -> DataFrame:
        place = F.coalesce(
            F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
        )
        ranked = sort_with_rank(sources.withColumn("place", place), "place", "rank")
        weight = constant_array(map(float, cycle), DoubleType())[
            (F.col("rank") - 1) % len(cycle)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and the tokens `taken` from it, repeats counted.

    The sources divide `share` of all tokens by weight. A target stops at `max_epochs` times its source, and the
    excess goes to the others by weight. Each source gives exactly its target, rounded to a whole token. `size`
    replaces the count of tokens, for instance by a tokenizer's.

    Null is a source of its own. Null and empty texts have size 0, and nothing is taken from them. Ids may be
    null or repeat: each row counts, and rows equal in id, text and source are interchangeable. An empty table
    gives an empty one. A column named like a result is replaced; all others pass through.
    """
    if share < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "share must not be negative, and max_epochs must be positive and finite"
        )
    lot = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), column(id_column), column(text_column)), 1
    )
    size = (
        F.regexp_count(text_or_empty(text_column), F.lit(_TOKEN_PATTERN))
        if size is None
        else F.coalesce(size, F.lit(0))
    )
    rows = stash_columns(
        docs, source=column(source_column), lot=lot, size=size.cast("long")
    )
    rows = _assign_range_buckets(HotKeyGroups(docs, id_column, rows, F.col("lot")))

    by_source = Window.partitionBy("source")
    cells = materialize(
        rows.groupBy("cell")
        .agg(F.sum("size").alias("size"))
        .withColumn("source", F.col("cell.source"))
        .withColumns(
            {
                "earlier": _exclusive_running_size(by_source.orderBy("cell")),
                "whole": F.sum("size").over(by_source),
            }
        )
    )
    sources = materialize(
        cells.select("source", F.col("whole").alias("source_size")).distinct()
    )
    targets = _allocate_token_budgets(
        materialize(weighting(sources)), share, max_epochs
    ).withColumnRenamed("source", "name")
    cells = cells.join(targets, F.col("source").eqNullSafe(F.col("name")))
    placed = rows.join(
        cells.select("cell", "earlier", "source_size", "target", "budget"), "cell"
    )

    whole = F.greatest("source_size", F.lit(1))
    left_over = (
        F.col("budget") % whole
        - F.col("earlier")
        - _exclusive_running_size(Window.partitionBy("cell").orderBy("lot", "size"))
    )
    epochs = F.call_function("div", F.col("budget"), whole)
    taken = epochs * F.col("size") + F.greatest(
        F.least(left_over, F.col("size")), F.lit(0)
    )
    figures = {name: F.col(name) for name in ("size", "source_size", "target", "taken")}
    return restore_columns(placed.withColumn("taken", taken), docs, **figures)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mixed corpus itself, with the columns of `docs`: a row for each time that `plan_mix` takes a document.

    The document on which a source's budget ends is cut after its last token within it. Odd rows are treated
    as by `plan_mix`, so those of size 0 are left out.
    """
    rows = stash_columns(
        docs,
        doc_id=column(id_column),
        text=column(text_column),
        source=column(source_column),
    )
    planned = plan_mix(rows, weighting, share=share, max_epochs=max_epochs, seed=seed)
    size, taken = F.col("size"), F.col("taken")
    copies = planned.withColumn(
        "epoch",
        F.explode(indices(F.ceil(taken / F.greatest(size, F.lit(1))).cast("int"))),
    )
    allowed = taken - F.col("epoch") * size
    head = F.array_join(
        F.slice(F.split("text", _TOKEN_END_PATTERN), 1, allowed.cast("int")), ""
    )
    return restore_columns(
        copies,
        docs,
        **{text_column: F.when(allowed < size, head).otherwise(F.col("text"))},
    )


def _assign_range_buckets(crowds: HotKeyGroups) -> DataFrame:
    """The rows with their `cell`: a source and a range of lots. A crowd ends a range, and each of its parts is one."""
    rows = with_range_number(
        crowds.dealt(), F.col("lot"), crowds.marks, "crowds_passed"
    )
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    # As a struct the cell is never null, so the null source joins like any other.
    cell = F.struct(
        "source",
        F.shiftright("lot", 63 - range_bits).alias("range"),
        "crowds_passed",
        "part",
    )
    return rows.withColumn("cell", cell)


def _exclusive_running_size(ordered: WindowSpec) -> Column:
    return F.sum("size").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")


def _allocate_token_budgets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Raise the tokens per unit of weight until no further source reaches its ceiling."""
    weight = F.col("weight")
    ceiling = F.col("source_size") * float(max_epochs)
    level, full_before = 0.0, None
    while True:
        is_full = ceiling <= weight * level
        full, everything, settled, free_weight = sources.agg(
            F.count_if(is_full),
            F.sum("source_size"),
            F.sum(F.when(is_full, ceiling)),
            F.sum(F.when(~is_full, weight)),
        ).first()
        if full == full_before or not free_weight:
            break
        level = max(level, (share * everything - (settled or 0)) / free_weight)
        full_before = full
    target = F.least(weight * level, ceiling)
    return sources.withColumns(
        {"target": target, "budget": F.least(F.floor(target + 0.5), F.floor(ceiling))}
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be given, finite and not negative")
