"""Daily counts of task changes."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.files import Location
from casewatch.functions.dates import day, interval
from casewatch.functions.predicates import is_in_progress, is_time_registration
from casewatch.operators.changes import deduplicate_changes
from casewatch.operators.fold import sum_or_zero
from casewatch.session import staging
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import TASK_CHANGES
from casewatch.sources.tables import Source
from casewatch.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=24)


class DailyTaskActivity(StreamJob):
    """Counts task changes incrementally, storing their IDs to deduplicate across micro-batches."""

    name = "daily_task_activity"

    @cached_property
    def counted(self) -> StoredTable:
        return self.table("counted", "change_id long", order="change_id")

    @cached_property
    def counts(self) -> StoredTable:
        return self.table(
            "counts",
            "change_day date, activity string, changes long, in_progress long, late_changes long",
            lambda existing_df, new_df: _sum_daily_counts(
                existing_df.unionByName(new_df)
            ),
        )

    def changes(self) -> DataFrame:
        activity = (
            F.when(F.col("is_deleted"), "deleted")
            .when(is_time_registration(), "time_registration")
            .otherwise("work")
        )
        is_late = F.col("logged_at") - F.col("changed_at") > interval(
            LATENESS_THRESHOLD
        )
        return self.feed(TASK_CHANGES).select(
            "change_id",
            day("changed_at").alias("change_day"),
            activity.alias("activity"),
            F.lit(1).alias("changes"),
            is_in_progress().cast("int").alias("in_progress"),
            is_late.cast("int").alias("late_changes"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with staging(self.spark) as stage:
            new_changes = stage(
                deduplicate_changes(batch_df, self.counted.read(before=version), stage)
            )
            self.counts.add(_sum_daily_counts(new_changes), version)
            self.counted.add(new_changes, version)

    def result(self) -> DataFrame:
        return self.counts.read()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("changes", "in_progress", "late_changes")
    ]
    return counts.groupBy("change_day", "activity").agg(*sums)


def stream_daily_task_activity(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Update and return the change counts per day and activity type, including how many were logged late."""
    return DailyTaskActivity(spark, source, output).catch_up()
