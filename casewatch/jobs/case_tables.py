"""Stored tables derived from case data: a per-case summary and a version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import files
from casewatch.functions.dates import day
from casewatch.functions.predicates import is_in_progress, lacks_closing_date
from casewatch.functions.text import normalize_text, null_if_empty
from casewatch.operators.changes import latest_per_key
from casewatch.operators.fold import (
    MeasureGroup,
    any_row,
    distinct_values,
    max_value,
    present,
    min_value,
    total,
)
from casewatch.operators.timeline import Timeline, lead, lag, running_count
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.session import resolve_output_dir
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import CASE_CHANGES, CASE_KEY
from casewatch.sources.tables import CaseTables, Source


def _write_table(
    df: DataFrame, output: files.Location | None, table_name: str
) -> DataFrame:
    spark = df.sparkSession
    table = StoredTable(
        spark, files.child(resolve_output_dir(spark, output), table_name), df.schema
    )
    table.replace(df)
    return table.read()


def case_summary(
    spark: SparkSession, source: Source, output: files.Location | None = None
) -> DataFrame:
    """Overwrite and return the summary table: one row per case with its key dates, addresses and task counts.

    Unlike the source tables, it can be joined on the case key without fan-out. A case has a closing date only if
    all of its detail rows have one.
    """
    tables = CaseTables(spark, source)
    tasks_df = tables.tasks.groupBy(CASE_KEY, "task_id").agg(
        F.bool_or(is_in_progress()).alias("in_progress"),
        F.max(day("afsluttetdato")).alias("finished"),
    )
    cases_df = aggregate_by_case(
        MeasureGroup(
            tables.cases, is_case=present(), opened=min_value(day("sagsdato"))
        ),
        MeasureGroup(
            tasks_df,
            tasks=total(F.lit(1)),
            tasks_in_progress=total(F.col("in_progress")),
            last_finished=max_value(F.col("finished")),
        ),
    )
    # Collecting a set makes Spark sort the input, so aggregate details separately from the large tasks table.
    details_df = aggregate_by_case(
        MeasureGroup(
            tables.details,
            decided=max_value(day("afgoerelsedato")),
            closed=max_value(day("afslutningsdato")),
            has_open_detail=any_row(lacks_closing_date()),
            addresses=distinct_values(null_if_empty(F.trim("sagsadresse"))),
        )
    )
    summary_df = (
        cases_df.filter("is_case")
        .join(details_df, CASE_KEY, "left")
        .select(
            CASE_KEY,
            "opened",
            "decided",
            F.when(~F.col("has_open_detail"), F.col("closed")).alias("closed"),
            F.coalesce("addresses", F.array()).alias("addresses"),
            "tasks",
            "tasks_in_progress",
            "last_finished",
        )
    )
    return _write_table(summary_df, output, "case_summary")


def case_history(
    spark: SparkSession, source: Source, output: files.Location | None = None
) -> DataFrame:
    """Overwrite and return the SCD Type 2 history of each case's state and caseworker.

    The history is rebuilt from the full change feed, so late-arriving changes correct adjacent validity periods.
    """
    return _write_table(
        build_case_history(CaseTables(spark, source).read(CASE_CHANGES)),
        output,
        "case_history",
    )


def build_case_history(case_changes_df: DataFrame) -> DataFrame:
    """Return one row per case version, valid until the next version or a deletion."""
    state = F.col("state")
    changed_at = F.col("changed_at")
    states_df = case_changes_df.select(
        CASE_KEY,
        changed_at,
        "change_id",
        F.struct(
            "is_deleted",
            normalize_text("tilstand").alias("tilstand"),
            normalize_text("sagsbehandler_brugernavn").alias("sagsbehandler"),
        ).alias("state"),
    )
    timeline = Timeline(states_df, CASE_KEY, "changed_at")
    deduplicated_df = latest_per_key(states_df, [CASE_KEY, "changed_at"], ["change_id"])
    transitions_df = timeline.scan(deduplicated_df, before=lag(state)).filter(
        ~state.eqNullSafe(F.col("before"))
    )
    is_version = ~state["is_deleted"]
    return (
        timeline.scan(
            transitions_df,
            valid_to=lead(changed_at),
            version_no=running_count(is_version),
        )
        .filter(is_version)
        .select(
            CASE_KEY,
            F.col("version_no").cast("int"),
            "state.tilstand",
            "state.sagsbehandler",
            changed_at.alias("valid_from"),
            "valid_to",
        )
    )
