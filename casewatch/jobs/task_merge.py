"""Merge the task change feed into a stored copy of the task table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casewatch import files
from casewatch.operators.changes import (
    apply_changes,
    get_latest_changes,
    drop_deleted_rows,
    with_tracking_columns,
    tracked_schema,
)
from casewatch.session import resolve_output_dir
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import SCHEMAS, TASK_CHANGES, TASKS
from casewatch.sources.tables import CaseTables, Source


def tasks_table(spark: SparkSession, output: files.Location) -> StoredTable:
    merge_func = partial(apply_changes, key="task_id")
    return StoredTable(
        spark, files.child(output, "tasks"), tracked_schema(SCHEMAS[TASKS]), merge_func
    )


def task_changes_merge(
    spark: SparkSession, source: Source, output: files.Location | None = None
) -> DataFrame:
    """Upsert and delete tasks by ID in the stored table, and return its current rows.

    The first run initializes the table from the task snapshot. Later runs accept any part of the feed, in any
    order, and write only the latest change per task. If a run fails, the previous version remains readable.
    """
    tables = CaseTables(spark, source)
    target = tasks_table(spark, resolve_output_dir(spark, output))
    if target.version is None:
        target.replace(with_tracking_columns(tables.tasks))
    target.add(
        get_latest_changes(tables.read(TASK_CHANGES).drop("logged_at"), "task_id")
    )
    return drop_deleted_rows(target.read()).select(SCHEMAS[TASKS].names)
