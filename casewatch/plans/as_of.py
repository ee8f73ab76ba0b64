"""Point-in-time view of the case tables, built by applying change feeds to their snapshot."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casewatch.functions.dates import day
from casewatch.operators.changes import get_latest_changes, drop_deleted_rows
from casewatch.operators.joins import anti_join
from casewatch.session import materialize
from casewatch.sources.schemas import CASE_CHANGES, CASE_KEY, CASES, TASK_CHANGES, TASKS
from casewatch.sources.tables import CaseTables, Source, resolve_table_locations


def source_as_of(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    task_filter: Callable[[DataFrame], DataFrame] = lambda tasks: tasks,
) -> Source:
    """Return a batch source whose cases and tasks include the changes logged before `run_date`, or all if it is None.

    Cases are materialised eagerly, since most queries read them several times. `task_filter` is a row-level
    filter that the query would apply anyway; pushing it down here reduces the number of rows to merge.
    """
    tables = CaseTables(spark, source)

    def merge_changes(
        table: str, feed: str, key: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot = tables.read(table)
        changes = tables.read(feed)
        if run_date is not None:
            changes = changes.filter(day("logged_at") < run_date)
        upserts = drop_deleted_rows(get_latest_changes(changes, key)).select(
            snapshot.columns
        )
        return anti_join(row_filter(snapshot), changes, key).unionByName(
            row_filter(upserts)
        )

    return {
        **resolve_table_locations(source),
        CASES: materialize(
            merge_changes(CASES, CASE_CHANGES, CASE_KEY, lambda cases: cases)
        ),
        TASKS: merge_changes(TASKS, TASK_CHANGES, "task_id", task_filter),
    }
