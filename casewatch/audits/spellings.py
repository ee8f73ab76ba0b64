"""Spelling variants that the reports' text predicates fail to match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.predicates import (
    CLOSED_STATE,
    IN_PROGRESS_STATUSES,
    is_in_progress,
    is_time_registration,
)
from casewatch.functions.text import LOOSE, normalize_text
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source

TIME_REGISTRATION_TITLE = "tidsregistrering"
_SEPARATORS = " \t\N{NO-BREAK SPACE}-"


def status_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct task status and case state with its row count.

    `recognised` flags values that the reports treat as in progress or closed. `missed` flags unrecognised
    values that would match if whitespace and hyphens were ignored.
    """
    tables = CaseTables(spark, source)
    return _spellings(
        tables.tasks, "status", "task_status", IN_PROGRESS_STATUSES
    ).unionByName(_spellings(tables.cases, "tilstand", "case_state", [CLOSED_STATE]))


def _strip_separators(text: Column) -> Column:
    return F.translate(F.lower(text), _SEPARATORS, "")


def _spellings(
    df: DataFrame, col_name: str, origin: str, known_values: Sequence[str]
) -> DataFrame:
    raw_value = F.col("raw_value")
    is_recognised = LOOSE.equals(raw_value, *known_values).eqNullSafe(True)
    is_normalized_match = _strip_separators(raw_value).isin(
        [_strip_separators(F.lit(text)) for text in known_values]
    )
    return (
        df.groupBy(F.col(col_name).alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(origin).alias("origin"),
            raw_value,
            _strip_separators(raw_value).alias("folded"),
            "row_count",
            is_recognised.alias("recognised"),
            (~is_recognised & is_normalized_match.eqNullSafe(True)).alias("missed"),
        )
    )


def time_registration_misspellings(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find likely misspellings of the time registration title among in-progress tasks.

    These tasks count as regular work, which keeps their cases off the report. `max_edits` is the maximum
    Levenshtein distance (single-character insertions, deletions or substitutions).
    """
    title = F.col("title")
    edit_distance = F.levenshtein(title, F.lit(TIME_REGISTRATION_TITLE), max_edits)
    return (
        CaseTables(spark, source)
        .tasks.filter(is_in_progress() & ~is_time_registration())
        .select(normalize_text("titel").alias("title"), CASE_KEY)
        .filter(edit_distance >= 0)
        .groupBy(title)
        .agg(F.count("*").alias("task_rows"), F.count_distinct(CASE_KEY).alias("cases"))
        .select(title, edit_distance.alias("edits"), "task_rows", "cases")
    )
