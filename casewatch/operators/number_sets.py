"""Bitsets of small integers, such as month or run numbers, stored in a few long columns.

A row that spans a range of periods is encoded as one bitset, and `bit_or` unions the bitsets of a key.
The row is therefore shuffled once rather than once per period.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.operators.fold import Measure

# Leaves room to compute 2**62 in a signed long.
_BITS_PER_WORD = 62


@dataclass(frozen=True)
class BitsetLayout:
    """Column layout of named bitsets over the integers from `first` to `last`, inclusive."""

    first: int
    last: int

    def _word_starts(self, name: str) -> dict[str, int]:
        starts = range(self.first, self.last + 1, _BITS_PER_WORD)
        return {f"{name}_{index}": start for index, start in enumerate(starts)}

    def union(
        self, name: str, first: Column, last: Column, where: Column | None = None
    ) -> dict[str, Measure]:
        """Return measures that union each row's inclusive range from `first` to `last` into the named bitset."""
        is_included = first <= last if where is None else where & (first <= last)
        return {
            word: Measure(
                F.when(
                    is_included, _bit_mask(last + 1 - start) - _bit_mask(first - start)
                ),
                F.bit_or,
            )
            for word, start in self._word_starts(name).items()
        }

    def holds(self, name: str, value: Column) -> Column:
        """Return whether the named bitset contains the value. Never null."""
        bits = [
            F.when(
                (value >= start) & (value < start + _BITS_PER_WORD),
                F.bit_get(word, value - start),
            )
            for word, start in self._word_starts(name).items()
        ]
        return F.coalesce(*bits).eqNullSafe(1)


def _bit_mask(position: Column) -> Column:
    clamped_position = F.least(F.greatest(position, F.lit(0)), F.lit(_BITS_PER_WORD))
    return F.call_function("shiftleft", F.lit(1).cast("long"), clamped_position)
