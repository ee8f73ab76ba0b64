"""A projection of tasks to the columns that determine findings: the case key and a time registration flag.

Jobs that update findings from the change feed track this projection, for in-progress tasks only,
instead of the full task table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.predicates import is_in_progress, is_time_registration
from casewatch.sources.schemas import CASE_KEY


def _is_active_case_task() -> Column:
    return F.col(CASE_KEY).isNotNull() & is_in_progress()


def select_active_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(_is_active_case_task()).select(
        "task_id", CASE_KEY, is_time_registration().alias("registers_time")
    )


def to_active_task_changes(
    task_changes: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Convert task changes to a change feed for `select_active_tasks`, marking inactive tasks as deleted."""
    return task_changes.select(
        "task_id",
        CASE_KEY,
        is_time_registration().alias("registers_time"),
        "change_id",
        "changed_at",
        (F.col("is_deleted") | ~_is_active_case_task().eqNullSafe(True)).alias(
            "is_deleted"
        ),
        *extra_columns,
    )
