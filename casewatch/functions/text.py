"""Text comparison and normalization. "Space" always means U+0020, not other whitespace."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextMode:
    """Case and trailing-space sensitivity for string comparisons. Comparing a null always yields null."""

    ignore_case: bool
    ignore_trailing_spaces: bool

    def fold(self, value: Column) -> Column:
        return F.lower(value) if self.ignore_case else value

    def unpad(self, value: Column) -> Column:
        return F.rtrim(value) if self.ignore_trailing_spaces else value

    def equals(self, value: Column, *candidates: str) -> Column:
        return self.fold(self.unpad(value)).isin(
            [self.fold(self.unpad(F.lit(candidate))) for candidate in candidates]
        )

    def contains(self, value: Column, substring: str) -> Column:
        return self.fold(value).contains(self.fold(F.lit(substring)))


# Mirrors a database with a case-insensitive collation and space-padded columns.
LOOSE = TextMode(ignore_case=True, ignore_trailing_spaces=True)
STRICT = TextMode(ignore_case=False, ignore_trailing_spaces=False)


def normalize_text(value: Column | str) -> Column:
    """Lowercase the value and trim leading and trailing spaces."""
    return F.lower(F.trim(value))


def normalize_or_null(value: Column | str) -> Column:
    return F.when(F.trim(value) != "", normalize_text(value))


def null_if_empty(value: Column) -> Column:
    return F.when(value != "", value)


def words(col_name: str) -> Column:
    """Tokenize a string column into lowercase letter sequences. Null yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(F.lower(col_name), F.lit("")), F.lit(r"[\p{L}\p{M}]+"), 0
    )
