"""Row-level predicates that encode the case system's business rules for cases, details and tasks."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.errors import BusinessError
from casewatch.functions.text import LOOSE, TextMode, normalize_or_null

# Source system values: the closed state, both spellings of "in progress", and the
# task title substring that identifies time registration.
CLOSED_STATE = "Afsluttet"
IN_PROGRESS_STATUSES = ("Igang", "I gang")
TIME_REGISTRATION = "Tidsreg"


@dataclass(frozen=True)
class RuleSettings:
    """Match values and text comparison options that determine whether a case is reported."""

    closed_states: Sequence[str] = (CLOSED_STATE,)
    in_progress_statuses: Sequence[str] = IN_PROGRESS_STATUSES
    title_pattern: str = TIME_REGISTRATION
    ignore_case: bool = True
    ignore_trailing_spaces: bool = True

    def __post_init__(self):
        for name in ("closed_states", "in_progress_statuses"):
            values = getattr(self, name)
            if (
                not isinstance(values, list | tuple)
                or not values
                or not all(isinstance(value, str) for value in values)
            ):
                raise BusinessError(f"{name} must be a list of at least one text")
        for name, expected_type in (
            ("title_pattern", str),
            ("ignore_case", bool),
            ("ignore_trailing_spaces", bool),
        ):
            if not isinstance(getattr(self, name), expected_type):
                raise BusinessError(f"{name} must be of type {expected_type.__name__}")

    @property
    def mode(self) -> TextMode:
        return TextMode(self.ignore_case, self.ignore_trailing_spaces)

    def is_unclosed(self) -> Column:
        return is_unclosed(self.mode, self.closed_states)

    def is_in_progress(self) -> Column:
        return is_in_progress(self.mode, self.in_progress_statuses)

    def is_time_registration(self) -> Column:
        return title_contains(self.title_pattern, self.mode)


def is_closed(
    mode: TextMode = LOOSE, states: Sequence[str] = (CLOSED_STATE,)
) -> Column:
    return mode.equals(F.col("tilstand"), *states)


def is_unclosed(
    mode: TextMode = LOOSE, states: Sequence[str] = (CLOSED_STATE,)
) -> Column:
    """Check that a case row is not in a closed state. Like `is_closed`, evaluates to null for a null state."""
    # The exact comparison is logically redundant, but it can be pushed down to the Parquet scan.
    return ~F.col("tilstand").isin(*states) & ~is_closed(mode, states)


def caseworker() -> Column:
    """Return the case row's caseworker username, normalized to match the staff list."""
    return normalize_or_null("sagsbehandler_brugernavn").alias("sagsbehandler")


def lacks_closing_date() -> Column:
    return F.col("afslutningsdato").isNull()


def may_be_in_progress(statuses: Sequence[str] = IN_PROGRESS_STATUSES) -> Column:
    """Prefilter on the status's first letter so Parquet predicate pushdown skips finished tasks (most rows)."""
    prefixes = sorted(
        {
            case_fn(status.rstrip(" ")[:1])
            for status in statuses
            for case_fn in (str, str.lower, str.upper)
        }
    )
    return reduce(operator.or_, map(F.col("status").startswith, prefixes))


def is_in_progress(
    mode: TextMode = LOOSE, statuses: Sequence[str] = IN_PROGRESS_STATUSES
) -> Column:
    return may_be_in_progress(statuses) & mode.equals(F.col("status"), *statuses)


def title_contains(substring: str, mode: TextMode = LOOSE) -> Column:
    """Check whether the title contains a substring. A null title evaluates to false, never null."""
    return F.coalesce(mode.contains(F.col("titel"), substring), F.lit(False))


def is_time_registration(mode: TextMode = LOOSE) -> Column:
    return title_contains(TIME_REGISTRATION, mode)


def is_unfinished() -> Column:
    return F.col("afsluttetdato").isNull()


def is_undated() -> Column:
    """Check whether a task has neither a finish date nor a deadline."""
    return is_unfinished() & F.col("fristdato").isNull()
