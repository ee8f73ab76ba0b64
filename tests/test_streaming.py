"""Tests for the streaming jobs with out-of-order events, small batches, stops and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from casewatch.sources.schemas import CASE_CHANGES, TASK_CHANGES
from casewatch.sources.tables import resolve_table_locations
from casewatch.streaming import (
    case_mirror,
    daily_activity,
    flags,
    idle_alerts,
    screening,
    work_after_closing,
)
from tests.comparison import bag
from tests.metrics import rows_read
from tests.tables import case, make_change, task, write_file, write_tables

QUERY_BY_JOB = {
    flags.TimeRegistrationFlags: flags.stream_time_registration_flags,
    case_mirror.CaseMirror: case_mirror.stream_case_upsert,
    screening.CaseScreening: screening.stream_case_screening,
    daily_activity.DailyTaskActivity: daily_activity.stream_daily_task_activity,
    idle_alerts.IdleAlerts: idle_alerts.stream_idle_alerts,
    work_after_closing.WorkAfterClosing: work_after_closing.stream_work_after_closing,
}
START = datetime(2025, 3, 1, 12)
MONTH = timedelta(hours=720)
MOMENT = timedelta(microseconds=1)


class Feeds:
    """Test source whose change feeds are initially empty directories that receive one Parquet file per batch."""

    def __init__(self, base_dir: Path, tables_dir: Path):
        self.source = {
            **resolve_table_locations(tables_dir),
            **{feed: base_dir / feed for feed in (CASE_CHANGES, TASK_CHANGES)},
        }
        self._deliveries = 0
        for feed in (CASE_CHANGES, TASK_CHANGES):
            self.source[feed].mkdir()

    def deliver(self, feed: str, *changes: dict) -> None:
        self._deliveries += 1
        write_file(self.source[feed] / f"{self._deliveries}.parquet", feed, changes)


def test_late_change_does_not_overwrite_newer_record_or_restore_deleted_case(
    spark, empty_tables, tmp_path
):
    feeds = Feeds(tmp_path, empty_tables)
    mirror = case_mirror.CaseMirror(spark, feeds.source, tmp_path)
    query = mirror.start("100 milliseconds")
    try:
        feeds.deliver(
            CASE_CHANGES,
            make_change(1, START, case("a")),
            make_change(2, START, case("b"), is_deleted=True),
        )
        query.processAllAvailable()
        feeds.deliver(
            CASE_CHANGES,
            make_change(3, START - MOMENT, case("a")),
            make_change(4, START - MOMENT, case("b")),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert mirror.cases.version == 2
    assert mirror.result().select("sagsuuid", "change_id").collect() == [("a", 1)]


def test_flag_is_cleared_when_non_time_registration_task_moves_to_case(spark, tmp_path):
    snapshot = [task(1, "a"), task(1, "a"), task(2, "b"), task(3, "b", titel="Høring")]
    feeds = Feeds(tmp_path, write_tables(tmp_path / "tables", case_tasks=snapshot))
    assert flags.stream_time_registration_flags(
        spark, feeds.source, tmp_path
    ).collect() == [("a", 1)]
    feeds.deliver(
        TASK_CHANGES,
        make_change(1, START, task(3, "a", titel="Høring")),
        make_change(2, START, task(4, "b")),
    )
    assert flags.stream_time_registration_flags(
        spark, feeds.source, tmp_path
    ).collect() == [("b", 2)]


def test_idle_alert_fires_as_event_time_advances_and_is_retracted_by_late_change(
    spark, empty_tables, tmp_path
):
    feeds = Feeds(tmp_path, empty_tables)

    def process_and_collect_alerts(*changes: dict) -> list[tuple]:
        feeds.deliver(TASK_CHANGES, *changes)
        return idle_alerts.stream_idle_alerts(spark, feeds.source, tmp_path).collect()

    case_a_task = task(1, "a", titel=None)
    case_b_task = task(2, "b")
    assert (
        process_and_collect_alerts(
            make_change(1, START, case_a_task),
            make_change(2, START + MONTH, case_b_task),
        )
        == []
    )
    assert process_and_collect_alerts(
        make_change(3, START + MONTH + MOMENT, case_b_task)
    ) == [("a", START, None)]
    assert process_and_collect_alerts(
        make_change(4, START + 2 * MONTH, case_a_task)
    ) == [("a", START, START + 2 * MONTH)]
    assert process_and_collect_alerts(make_change(5, START + MONTH, case_a_task)) == []


def test_late_closing_event_joins_task_changes_within_horizon(
    spark, empty_tables, tmp_path
):
    feeds = Feeds(tmp_path, empty_tables)
    delays = [timedelta(0), MOMENT, MONTH, MONTH + MOMENT]
    feeds.deliver(
        TASK_CHANGES,
        *[
            make_change(change_id, START + delay, task(1, "a"))
            for change_id, delay in enumerate(delays)
        ],
    )
    assert (
        work_after_closing.stream_work_after_closing(
            spark, feeds.source, tmp_path
        ).count()
        == 0
    )
    feeds.deliver(CASE_CHANGES, make_change(1, START, case("a", tilstand="Afsluttet")))
    joined_df = work_after_closing.stream_work_after_closing(
        spark, feeds.source, tmp_path
    )
    assert bag(joined_df.select("case_change_id", "task_change_id")) == bag(
        [(1, 1), (1, 2)]
    )


@pytest.mark.parametrize("job", QUERY_BY_JOB, ids=lambda job: job.name)
def test_small_batch_with_old_change_id_avoids_full_state_scan(
    spark, empty_tables, tmp_path, job
):
    feeds = Feeds(tmp_path, empty_tables)
    history_size = 200_000

    def write_changes(change_ids) -> None:
        events = [
            (
                change_id,
                f"case {change_id % 150_001}",
                START + change_id * timedelta(seconds=30),
            )
            for change_id in change_ids
        ]
        feeds.deliver(
            TASK_CHANGES,
            *[
                make_change(n, changed_at, task(n, key, titel="Høring"))
                for n, key, changed_at in events
            ],
        )
        feeds.deliver(
            CASE_CHANGES,
            *[
                make_change(n, changed_at, case(key, tilstand="Afsluttet"))
                for n, key, changed_at in events
            ],
        )

    write_changes(range(0, 2 * history_size, 2))
    job(spark, feeds.source, tmp_path).catch_up()
    write_changes([1, 2 * history_size + 1])
    assert (
        0
        < rows_read(spark, job(spark, feeds.source, tmp_path).catch_up)
        < history_size / 5
    )
