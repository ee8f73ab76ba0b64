"""Incrementally flag cases whose only in-progress tasks are time registrations."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.files import Location
from casewatch.operators.changes import (
    apply_changes,
    get_latest_changes,
    drop_deleted_rows,
    with_tracking_columns,
)
from casewatch.operators.fold import union_by_name
from casewatch.operators.pruning import make_key_filter
from casewatch.plans.work import to_active_task_changes, select_active_tasks
from casewatch.session import staging
from casewatch.sinks.stored_table import StoredTable, upsert_by
from casewatch.sources.schemas import CASE_KEY, TASK_CHANGES
from casewatch.sources.tables import Source
from casewatch.streaming.job import STARTING_VERSION, StreamJob


class TimeRegistrationFlags(StreamJob):
    """Maintains two task counts per case by applying deltas from each micro-batch.

    A changed task's previous state is subtracted and its new state is added, so the case's
    unchanged tasks never need to be recounted.
    """

    name = "time_registration_flags"

    @cached_property
    def work(self) -> StoredTable:
        """Task state: one row per in-progress task and case, plus the latest change of every changed task."""
        return self.table(
            "work",
            "task_id long, sagsuuid string, registers_time boolean, "
            "change_id long, changed_at timestamp_ntz, is_deleted boolean",
            partial(apply_changes, key="task_id"),
            order="task_id",
        )

    @cached_property
    def flags(self) -> StoredTable:
        return self.table(
            "flags",
            "sagsuuid string, tasks long, other_tasks long, is_flagged boolean, version long",
            upsert_by(CASE_KEY),
            order=CASE_KEY,
        )

    def prepare(self) -> None:
        if self.work.version is None:
            grouped_tasks = select_active_tasks(self.source.tasks).groupBy(
                "task_id", CASE_KEY
            )
            unique_tasks = grouped_tasks.agg(
                F.bool_and("registers_time").alias("registers_time")
            )
            self.work.replace(with_tracking_columns(unique_tasks), STARTING_VERSION)
        if self.flags.version is None:
            self.flags.replace(
                _compute_flags(_to_count_deltas(self.work.read(), 1), STARTING_VERSION),
                STARTING_VERSION,
            )

    def changes(self) -> DataFrame:
        return to_active_task_changes(self.feed(TASK_CHANGES))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with staging(self.spark) as stage:
            changes = stage(get_latest_changes(batch_df, "task_id"))
            old_state = stage(
                self.work.read(before=version, only=make_key_filter(changes, "task_id"))
            )
            affected_tasks = old_state.unionByName(changes)
            new_state = get_latest_changes(affected_tasks, "task_id")
            affected_cases = drop_deleted_rows(affected_tasks).select(CASE_KEY)
            counts = self.flags.read(
                before=version, only=make_key_filter(affected_cases, CASE_KEY)
            )
            self.flags.add(
                _compute_flags(
                    union_by_name(
                        counts,
                        _to_count_deltas(old_state, -1),
                        _to_count_deltas(new_state, 1),
                    ),
                    version,
                ),
                version,
            )
            self.work.add(new_state, version)

    def result(self) -> DataFrame:
        return self.flags.read().filter("is_flagged").select(CASE_KEY, "tasks")


def _to_count_deltas(tasks: DataFrame, sign: int) -> DataFrame:
    other_tasks = F.when(F.col("registers_time"), 0).otherwise(sign)
    return drop_deleted_rows(tasks).select(
        CASE_KEY, F.lit(sign).alias("tasks"), other_tasks.alias("other_tasks")
    )


def _compute_flags(counts: DataFrame, version: int) -> DataFrame:
    is_flagged = (F.col("tasks") > 0) & (F.col("other_tasks") == 0)
    return (
        counts.groupBy(CASE_KEY)
        .agg(F.sum("tasks").alias("tasks"), F.sum("other_tasks").alias("other_tasks"))
        .withColumns({"is_flagged": is_flagged, "version": F.lit(version)})
    )


def stream_time_registration_flags(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Update the flags and return the flagged cases with their in-progress task counts."""
    return TimeRegistrationFlags(spark, source, output).catch_up()
