"""Track when each case was flagged as having only time registration in progress."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch import defaults, files
from casewatch.functions.dates import day
from casewatch.operators.changes import drop_deleted_rows, latest_per_key
from casewatch.operators.fold import MeasureGroup, union_by_name
from casewatch.operators.joins import look_up
from casewatch.operators.number_sets import BitsetLayout
from casewatch.operators.ranges import with_range_number
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.plans.work import to_active_task_changes, select_active_tasks
from casewatch.session import materialize, resolve_output_dir
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import CASE_KEY, TASK_CHANGES
from casewatch.sources.tables import CaseTables, Source


class Ledger:
    """A table with one row per case ever flagged, versioned by the latest recorded run date."""

    def __init__(self, spark: SparkSession, output: files.Location):
        self._table = StoredTable(
            spark,
            files.child(output, "findings_ledger"),
            "sagsuuid string, first_seen date, last_seen date, times_seen int, is_current boolean",
        )

    def pending(self, run_dates: Sequence[date]) -> list[date]:
        """Return the dates after the last recorded run, in ascending order."""
        current_version = self._table.version or 0
        return sorted(
            {
                run_date
                for run_date in run_dates
                if _date_to_version(run_date) > current_version
            }
        )

    def record(self, flagged_df: DataFrame, run_date: date) -> None:
        """Upsert one run's distinct case keys. This is a no-op if the run is already recorded."""
        updates_df = flagged_df.select(
            CASE_KEY,
            F.lit(run_date).alias("first_seen"),
            F.lit(run_date).alias("last_seen"),
            F.lit(1).alias("times_seen"),
        )
        merged_df = (
            union_by_name(self.read(), updates_df)
            .groupBy(CASE_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("times_seen").cast("int").alias("times_seen"),
            )
            .withColumn("is_current", F.col("last_seen") == run_date)
        )
        self._table.replace(merged_df, _date_to_version(run_date))

    def read(self) -> DataFrame:
        return self._table.read()


def _date_to_version(run_date: date) -> int:
    return int(f"{run_date:%Y%m%d}")


def findings_ledger(
    spark: SparkSession,
    source: Source,
    output: files.Location | None = None,
    run_dates: Sequence[date] = defaults.LEDGER_RUN_DATES,
) -> DataFrame:
    """Record all pending runs in date order and return the ledger.

    The ledger distinguishes cases that have been stalled for months from newly flagged ones.
    """
    ledger = Ledger(spark, resolve_output_dir(spark, output))
    pending_dates = ledger.pending(run_dates)
    if pending_dates:
        tables = CaseTables(spark, source)
        findings_df = materialize(
            findings_per_run(tables.tasks, tables.read(TASK_CHANGES), pending_dates)
        )
        for run_index, run_date in enumerate(pending_dates):
            ledger.record(findings_df.filter(F.col("run") == run_index), run_date)
    return ledger.read()


def findings_per_run(
    tasks_df: DataFrame, task_changes_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the flagged cases for each zero-based run index, in a single pass over the tasks."""
    bitset = BitsetLayout(first=0, last=len(run_dates) - 1)
    run_index = F.col("run")
    first_run = F.col("first_run")
    last_run = F.col("last_run")
    measures = MeasureGroup(
        _active_tasks_with_run_range(tasks_df, task_changes_df, run_dates),
        **bitset.union("has_work", first_run, last_run),
        **bitset.union(
            "has_other_work", first_run, last_run, where=~F.col("registers_time")
        ),
    )
    return (
        aggregate_by_case(measures)
        .withColumn(
            "run", F.explode(F.sequence(F.lit(bitset.first), F.lit(bitset.last)))
        )
        .filter(
            bitset.holds("has_work", run_index)
            & ~bitset.holds("has_other_work", run_index)
        )
        .select(run_index, CASE_KEY)
    )


def _active_tasks_with_run_range(
    tasks_df: DataFrame, task_changes_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each in-progress task version with the first and last run for which it is valid.

    A run sees the snapshot plus the changes logged before its date. A snapshot row is therefore valid
    until the first run that sees a change to its task. From then on, the latest visible change applies.
    """
    num_runs = len(run_dates)
    first_run = F.col("first_run")
    visible_df = task_changes_df.filter(day("logged_at") < run_dates[-1])
    changes_df = to_active_task_changes(
        with_range_number(
            visible_df, F.date_add(day("logged_at"), 1), run_dates, "first_run"
        ),
        first_run,
    )

    # Each window partition has at most one row per run, regardless of how often the task changed.
    task_window = Window.partitionBy("task_id").orderBy(first_run)
    state = F.struct(
        "changed_at", "change_id", "is_deleted", CASE_KEY, "registers_time"
    )
    versions_df = (
        latest_per_key(
            changes_df, ["task_id", "first_run"], ["changed_at", "change_id"]
        )
        .withColumns(
            {
                "state": F.max(state).over(task_window),
                "last_run": F.lead(first_run, default=num_runs).over(task_window) - 1,
            }
        )
        .select("state.*", first_run, "last_run")
    )
    first_changes_df = changes_df.groupBy("task_id").agg(
        F.min(first_run).alias("replaced_in")
    )
    snapshot_df = look_up(
        select_active_tasks(tasks_df), first_changes_df, "task_id", "left"
    ).withColumns(
        {
            "first_run": F.lit(0),
            "last_run": F.coalesce("replaced_in", F.lit(num_runs)) - 1,
        }
    )
    return union_by_name(snapshot_df, drop_deleted_rows(versions_df))
