"""Alerts for idle cases. Time registrations and deletions do not count as activity."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.files import Location
from casewatch.functions.dates import interval, period_index
from casewatch.functions.predicates import is_time_registration
from casewatch.operators.fold import union_by_name
from casewatch.operators.pruning import make_key_filter
from casewatch.session import staging
from casewatch.sinks.stored_table import StoredTable, upsert_by
from casewatch.sources.schemas import CASE_KEY, TASK_CHANGES
from casewatch.sources.tables import Source
from casewatch.streaming.job import StreamJob

IDLE_THRESHOLD = timedelta(days=30)


class IdleAlerts(StreamJob):
    """Detects idle gaps, storing only each case's first and last activity per `IDLE_THRESHOLD` period.

    An idle gap cannot fit within one period, so these timestamps are sufficient and state grows by
    about twelve rows per case per year regardless of volume. Each micro-batch recomputes alerts for
    cases that changed or crossed the threshold, retracting alerts whose gaps were filled by late data.
    The current time is the maximum event time seen in the feed.
    """

    name = "idle_alerts"

    @cached_property
    def spans(self) -> StoredTable:
        """Activity spans. Non-work changes are stored under a null case key because they also advance event time."""
        return self.table(
            "spans",
            "sagsuuid string, period long, first_at timestamp_ntz, last_at timestamp_ntz",
            lambda existing_df, new_df: _merge_spans(existing_df.unionByName(new_df)),
            order=CASE_KEY,
        )

    @cached_property
    def endings(self) -> StoredTable:
        """Sorted span end times, used to look up spans that cross the idle threshold."""
        return self.table("endings", "second long, sagsuuid string", order="second")

    @cached_property
    def clock(self) -> StoredTable:
        """Single-row table holding the maximum event time seen."""
        return self.table("clock", "last_at timestamp_ntz")

    @cached_property
    def alerts(self) -> StoredTable:
        return self.table(
            "alerts",
            "sagsuuid string, silences array<struct<last_work_at: timestamp_ntz, resumed_at: timestamp_ntz>>, "
            "version long",
            upsert_by(CASE_KEY),
            order=CASE_KEY,
        )

    def changes(self) -> DataFrame:
        changed_at = F.col("changed_at")
        return self.feed(TASK_CHANGES).select(
            F.when(
                ~F.col("is_deleted") & ~is_time_registration(), F.col(CASE_KEY)
            ).alias(CASE_KEY),
            period_index(changed_at, IDLE_THRESHOLD).alias("period"),
            changed_at.alias("first_at"),
            changed_at.alias("last_at"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with staging(self.spark) as stage:
            new_spans = stage(
                _merge_spans(batch_df).withColumn("second", _second(F.col("last_at")))
            )
            self.spans.add(new_spans, version)
            self.endings.add(new_spans.filter(F.col(CASE_KEY).isNotNull()), version)
            previous_clock = self.clock.read(before=version)
            self.clock.replace(
                union_by_name(previous_clock, new_spans).agg(
                    F.max("last_at").alias("last_at")
                ),
                version,
            )
            current_clock = self.clock.read()
            affected_cases = stage(
                union_by_name(
                    self._fell_due(previous_clock, current_clock, version), new_spans
                )
                .select(CASE_KEY)
                .distinct()
            )
            spans = self.spans.read(only=make_key_filter(affected_cases, CASE_KEY))
            self.alerts.add(
                _find_idle_gaps(spans, current_clock.scalar()).withColumn(
                    "version", F.lit(version)
                ),
                version,
            )

    def _fell_due(
        self, previous_clock: DataFrame, current_clock: DataFrame, version: int
    ) -> DataFrame:
        """Return earlier span ends whose age reached `IDLE_THRESHOLD` between `previous_clock` and `current_clock`."""
        idle_cutoff = _second(F.max("last_at") - interval(IDLE_THRESHOLD))
        start, end = (
            clock.agg(idle_cutoff).first()[0]
            for clock in (previous_clock, current_clock)
        )
        return self.endings.read(before=version).filter(
            F.col("second").between(F.lit(start), F.lit(end))
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(CASE_KEY, F.inline("silences"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(CASE_KEY, "period").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _second(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds, since Parquet predicate pushdown works on numbers but not timestamp_ntz."""
    return period_index(timestamp, timedelta(seconds=1))


def _find_idle_gaps(spans: DataFrame, now: Column) -> DataFrame:
    """Return one row per case with a possibly empty array of its idle gaps."""
    resumed_at = F.lead("first_at").over(Window.partitionBy(CASE_KEY).orderBy("period"))
    is_idle_gap = F.coalesce("resumed_at", "now") > F.col("last_work_at") + interval(
        IDLE_THRESHOLD
    )
    return (
        spans.select(
            CASE_KEY,
            F.col("last_at").alias("last_work_at"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn("now", now)
        .groupBy(CASE_KEY)
        .agg(
            F.collect_list(
                F.when(is_idle_gap, F.struct("last_work_at", "resumed_at"))
            ).alias("silences")
        )
    )


def stream_idle_alerts(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Update and return the alerts, with the last activity before each idle gap and the time work resumed."""
    return IdleAlerts(spark, source, output).catch_up()
