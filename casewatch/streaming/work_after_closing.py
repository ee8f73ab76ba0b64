"""Detect tasks saved as in progress shortly after their case was saved as closed."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.files import Location
from casewatch.functions.dates import interval, period_index
from casewatch.functions.predicates import is_closed, is_in_progress
from casewatch.operators.changes import deduplicate_changes, drop_deleted_rows
from casewatch.operators.fold import union_by_name
from casewatch.operators.joins import pair_rows
from casewatch.operators.pruning import key_pushdown_predicate
from casewatch.session import staging
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import CASE_CHANGES, CASE_KEY, TASK_CHANGES
from casewatch.sources.tables import Source
from casewatch.streaming.job import StreamJob

HORIZON = timedelta(days=30)


class WorkAfterClosing(StreamJob):
    """Joins the case and task feeds, emitting each match in the micro-batch where its second event arrives.

    Spark's built-in stream-stream join would hold the full history in state, with a hot case key skewing
    one partition. This job stores the history in a table, and each batch reads only the relevant cases and periods.
    """

    name = "work_after_closing"

    @cached_property
    def events(self) -> StoredTable:
        return self.table(
            "events",
            "is_closing boolean, change_id long, sagsuuid string, task_id long, changed_at timestamp_ntz, period long",
            order=CASE_KEY,
        )

    @cached_property
    def seen(self) -> StoredTable:
        return self.table(
            "seen", "is_closing boolean, change_id long", order="change_id"
        )

    @cached_property
    def pairs(self) -> StoredTable:
        return self.table(
            "pairs",
            "case_change_id long, task_change_id long, sagsuuid string, task_id long, "
            "closed_at timestamp_ntz, worked_at timestamp_ntz",
        )

    def changes(self) -> DataFrame:
        closings = (
            self.feed(CASE_CHANGES)
            .filter(is_closed())
            .withColumn("is_closing", F.lit(True))
        )
        task_events = (
            self.feed(TASK_CHANGES)
            .filter(is_in_progress())
            .withColumn("is_closing", F.lit(False))
        )
        return (
            drop_deleted_rows(union_by_name(closings, task_events))
            .filter(F.col(CASE_KEY).isNotNull())
            .select("is_closing", "change_id", CASE_KEY, "task_id", "changed_at")
            .withColumn("period", period_index(F.col("changed_at"), HORIZON))
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        period = F.col("period")
        is_closing = F.col("is_closing")
        history = self.events.read(before=version)
        seen_ids = self.seen.read(before=version)
        with staging(self.spark) as stage:
            # Change IDs are only unique within a feed, so deduplicate each feed separately.
            feed_filters = (is_closing, ~is_closing)
            new_events = stage(
                union_by_name(
                    *[
                        deduplicate_changes(
                            batch_df.filter(in_feed), seen_ids.filter(in_feed), stage
                        )
                        for in_feed in feed_filters
                    ]
                )
            )
            batch_periods = new_events.agg(F.collect_set(period)).first()[0]
            candidate_periods = {
                index + offset for index in batch_periods for offset in (-1, 0, 1)
            }
            candidates = history.filter(
                period.isin(candidate_periods)
                & key_pushdown_predicate(new_events, CASE_KEY)
            )
            matches = union_by_name(
                _join_work_to_closings(
                    candidates.filter(is_closing), new_events.filter(~is_closing)
                ),
                _join_work_to_closings(
                    new_events.filter(is_closing),
                    union_by_name(candidates, new_events).filter(~is_closing),
                ),
            )
            self.pairs.add(matches, version)
            self.events.add(new_events, version)
            self.seen.add(new_events, version)

    def result(self) -> DataFrame:
        return self.pairs.read()


def _join_work_to_closings(closings: DataFrame, task_events: DataFrame) -> DataFrame:
    """Join each case closing to the task events that follow it within `HORIZON`.

    Matches fall in the closing's period or the next, so the range join can run as an equi-join.
    """
    period = F.col("period")
    closed_at = F.col("closed_at")
    worked_at = F.col("worked_at")
    join_key = F.concat_ws(":", period, CASE_KEY).alias("slot")
    closings = closings.withColumn(
        "period", F.explode(F.array(period, period + 1))
    ).select(
        join_key,
        CASE_KEY,
        F.col("change_id").alias("case_change_id"),
        F.col("changed_at").alias("closed_at"),
    )
    task_events = task_events.select(
        join_key,
        "task_id",
        F.col("change_id").alias("task_change_id"),
        F.col("changed_at").alias("worked_at"),
    )
    is_within_horizon = (worked_at > closed_at) & (
        worked_at <= closed_at + interval(HORIZON)
    )
    return (
        pair_rows(closings, task_events, "slot").filter(is_within_horizon).drop("slot")
    )


def stream_work_after_closing(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Process the available changes from both feeds and return case closings joined to the work that followed."""
    return WorkAfterClosing(spark, source, output).catch_up()
