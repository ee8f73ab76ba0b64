"""Tests for stored tables and the batch jobs that update them incrementally."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casewatch import defaults
from casewatch.catalog import load_reference_sql
from casewatch.jobs.case_tables import case_history
from casewatch.jobs.export_ingest import (
    case_export_ingest,
    loaded_cases_table,
    quarantine_table,
)
from casewatch.jobs.ledger import Ledger, findings_ledger
from casewatch.jobs.task_merge import task_changes_merge
from casewatch.jobs.worklists import caseworker_worklists
from casewatch.sinks.stored_table import StoredTable, upsert_by
from casewatch.sources.tables import CaseTables, resolve_table_locations
from tests.comparison import assert_matches_sql, bag
from tests.tables import case, make_change, detail, task, write_tables

SCHEMA = "key string, version long"


def create_keyed_table(spark, table_dir: Path, **options) -> StoredTable:
    return StoredTable(spark, str(table_dir), SCHEMA, upsert_by("key"), **options)


def create_versioned_keys_df(spark, keys: str, version: int):
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(keys))), F.lit(version))
        .toDF("key", "version")
    )


def test_add_upserts_rows_and_writes_are_idempotent_per_version(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    assert (table.version, table.read().collect()) == (None, [])
    table.add(create_versioned_keys_df(spark, "ab", 1), 1)
    table.add(create_versioned_keys_df(spark, "bc", 2), 2)
    table.add(create_versioned_keys_df(spark, "x", 2), 2)
    table.replace(create_versioned_keys_df(spark, "y", 1), 1)
    assert (table.version, dict(table.read().collect())) == (
        2,
        {"a": 1, "b": 2, "c": 2},
    )
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 1}


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    table.replace(create_versioned_keys_df(spark, "a", 0))
    with pytest.raises(PySparkException):
        table.replace(
            create_versioned_keys_df(spark, "b", 1).withColumn(
                "key", F.raise_error(F.col("key")).cast("string")
            )
        )
    assert dict(table.read().collect()) == {"a": 0}
    table.replace(create_versioned_keys_df(spark, "b", 1))
    assert dict(table.read().collect()) == {"b": 1}


def test_compaction_preserves_rows_and_keeps_files_from_previous_runs(spark, tmp_path):
    create_keyed_table(spark, tmp_path).replace(
        create_versioned_keys_df(spark, "az", 0)
    )
    [previous_run_dir] = tmp_path.iterdir()
    table = create_keyed_table(spark, tmp_path, max_folders=2)
    for version, keys in enumerate(["ab", "bc", "cd", "de", "ef", "fg"], start=1):
        table.add(create_versioned_keys_df(spark, keys, version), version)
    assert dict(table.read().collect()) == {
        "z": 0,
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
        "e": 5,
        "f": 6,
        "g": 6,
    }
    assert dict(table.read(before=6).collect()) == {
        "z": 0,
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
        "e": 5,
        "f": 5,
    }
    assert table.superseded() == [str(previous_run_dir)]
    assert len(list(tmp_path.iterdir())) == 4


@pytest.mark.parametrize(
    ("merge", "versions_kept"), [(None, range(1, 7)), (upsert_by("key"), [6])]
)
def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, tmp_path, merge, versions_kept
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, merge, max_folders=3)
    table.replace(
        spark.range(5_000).selectExpr("md5(string(id)) AS key", "0 AS version")
    )
    [base_dir] = tmp_path.iterdir()
    for version in range(1, 7):
        table.add(create_versioned_keys_df(spark, "a", version))
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert base_dir.name in input_dirs and len(input_dirs) <= 3
    assert bag(table.read().select("version")) == {(0,): 5_000} | bag(
        zip(versions_kept)
    )


def test_large_deltas_are_compacted_on_next_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("casewatch.sinks.stored_table.CHEAP_MERGE_BYTES", 0)
    table = create_keyed_table(spark, tmp_path)
    for version, keys in enumerate(["ab", "bc", "c"]):
        table.add(create_versioned_keys_df(spark, keys, version))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert dict(table.read().collect()) == {"a": 0, "b": 1, "c": 2}


def test_incremental_merge_and_full_replay_give_same_result(
    spark, odd_tables, tmp_path
):
    changes_df = CaseTables(spark, odd_tables).read("task_changes")
    for batch_df in (
        changes_df.filter("month(changed_at) > 3"),
        changes_df.filter("month(changed_at) <= 3"),
    ):
        merged_df = task_changes_merge(
            spark,
            {**resolve_table_locations(odd_tables), "task_changes": batch_df},
            tmp_path,
        )
    assert_matches_sql(merged_df, odd_tables, load_reference_sql(task_changes_merge))
    assert_matches_sql(
        task_changes_merge(spark, odd_tables, tmp_path),
        odd_tables,
        load_reference_sql(task_changes_merge),
    )


def test_ledger_resumes_without_double_counting_runs(spark, odd_tables, tmp_path):
    run_dates = defaults.LEDGER_RUN_DATES
    ledger = Ledger(spark, tmp_path)
    findings_ledger(spark, odd_tables, tmp_path, run_dates[:3])
    assert ledger.pending(run_dates) == list(run_dates[3:])
    findings_ledger(spark, odd_tables, tmp_path)
    ledger.record(ledger.read(), run_dates[-1])
    assert_matches_sql(
        findings_ledger(spark, odd_tables, tmp_path),
        odd_tables,
        load_reference_sql(findings_ledger),
    )


def test_late_arriving_change_corrects_stored_history(spark, tmp_path):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    initial_changes = [
        make_change(1, january, case("a")),
        make_change(2, march, case("a", tilstand=" MODTAGET")),
    ]

    def run_case_history(changes: list[dict]) -> list[tuple]:
        history_df = case_history(
            spark,
            write_tables(tmp_path / f"source{len(changes)}", case_changes=changes),
            tmp_path,
        )
        return sorted(
            history_df.select(
                "version_no", "tilstand", "valid_from", "valid_to"
            ).collect()
        )

    assert run_case_history(initial_changes) == [(1, "modtaget", january, None)]
    assert run_case_history(
        [*initial_changes, make_change(3, february, case("a", tilstand="Afgjort"))]
    ) == [
        (1, "modtaget", january, february),
        (2, "afgjort", february, march),
        (3, "modtaget", march, None),
    ]


def test_ingest_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    # All export lines, including the invalid ones, are synthetic test data.
    key = "0A1B2C3D-0000-4000-8000-00000000000F"
    raw_lines = [
        "sagsuuid;a;b;c;d;e",
        f'{key};S1;ukendt;"a;b";;Modtaget',
        'løs;"',
        ";S2;;;;",
        None,
        f"{key};S3;0001-01-01;;;",
    ]
    records = [
        {"line_id": line_id, "file_name": "cases.csv", "line_text": text}
        for line_id, text in enumerate(raw_lines)
    ]
    for run, batch in enumerate([records[:3], records, records]):
        case_export_ingest(
            spark,
            write_tables(tmp_path / f"source{run}", case_export_lines=batch),
            tmp_path,
        )
    assert sorted(loaded_cases_table(spark, tmp_path).read().collect()) == [
        (1, "cases.csv", key.lower(), "S1", None, "a;b", None, "Modtaget"),
        (5, "cases.csv", key.lower(), "S3", date(1, 1, 1), None, None, None),
    ]
    assert sorted(quarantine_table(spark, tmp_path).read().collect()) == [
        (2, "cases.csv", raw_lines[2], "malformed"),
        (3, "cases.csv", raw_lines[3], "bad_key"),
    ]


def test_worklists_are_partitioned_by_caseworker_and_rerun_removes_stale_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def run_and_list_partitions(*users: str):
        source = write_tables(
            tmp_path / f"source{len(users)}",
            building_cases=[
                case(user, sagsbehandler_brugernavn=user) for user in users
            ],
            case_details=map(detail, users),
            case_tasks=[task(1, user) for user in users],
        )
        assert bag(
            caseworker_worklists(spark, source, tmp_path).select("sagsbehandler")
        ) == bag(zip(users))
        return sorted(
            partition_dir.name
            for partition_dir in (tmp_path / "20250101 worklists").glob("caseworker=*")
        )

    assert len(run_and_list_partitions("bs1", "007", "../vikar/æ")) == 3
    assert run_and_list_partitions("007") == ["caseworker=007"]
    assert len(list(tmp_path.glob("_replaced/*/20250101 worklists/caseworker=*"))) == 3
