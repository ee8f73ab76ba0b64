"""CLI tests, run in the shared test Spark session."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from casewatch.catalog import QUERIES
from casewatch.cli import main
from tests.tables import case, make_change, detail, task, write_file, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on one reportable case and returns the exit code and output directory names."""
    tables = {
        "building_cases": [case("a")],
        "case_details": [detail("a")],
        "case_tasks": [task(1, "a")],
    }
    source = write_tables(tmp_path / "source", **tables)
    output = tmp_path / "output"

    def run_command(*args: str) -> tuple[int, list[str]]:
        exit_code = main([*args, "--source", str(source), "--output", str(output)])
        return exit_code, sorted(path.name for path in output.glob("*"))

    return run_command


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_daily_writes_csv_reports(run, tmp_path):
    exit_code, output_dirs = run("daily", "--run-date", "2025-03-04", "--format", "csv")
    assert (exit_code, output_dirs) == (
        0,
        ["20250304 time_registration_only", "20250304 undated_or_taskless"],
    )
    assert len(list(tmp_path.glob("output/*/*.csv"))) == 2


def test_report_applies_changes(run, tmp_path):
    completion_change = make_change(
        1, datetime(2025, 3, 3), task(1, "a", afsluttetdato=datetime(2025, 3, 3))
    )
    write_file(
        tmp_path / "source" / "task_changes.parquet",
        "task_changes",
        [completion_change],
    )
    assert run(
        "report", "no_activity", "--run-date", "2025-03-04", "--apply-changes"
    ) == (0, ["20250304 no_activity"])
    assert pq.read_table(tmp_path / "output" / "20250304 no_activity")[
        "Sagsnummer"
    ].to_pylist() == ["S-a"]


def test_query_uses_run_date_and_writes_result(run, tmp_path):
    assert run("query", "dormant_cases", "--run-date", "2025-05-03") == (
        0,
        ["20250503 dormant_cases"],
    )
    assert pq.read_table(tmp_path / "output" / "20250503 dormant_cases")[
        "idle_days"
    ].to_pylist() == [365]


def test_stream_stops_after_processing_available_data(run):
    assert run("stream", "case_mirror") == (0, ["case_mirror"])


def test_schema_mismatch_fails_and_logs_missing_column(run, tmp_path, caplog):
    write_file(tmp_path / "wrong.parquet", "case_details", [])
    assert run("daily", "--table", f"case_tasks={tmp_path / 'wrong.parquet'}") == (
        1,
        [],
    )
    assert "column task_id is missing" in caplog.text


def test_daily_applies_settings_and_writes_reusable_snapshot(run, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"closed_states": ["Modtaget"]}', encoding="utf-8")
    exit_code, output_dirs = run(
        "daily",
        "--run-date",
        "2025-03-04",
        "--snapshot",
        "--settings",
        str(settings_path),
    )
    assert (exit_code, output_dirs[0]) == (0, "20250304 snapshot")
    assert (
        pq.read_table(tmp_path / "output" / "20250304 time_registration_only").num_rows
        == 0
    )

    snapshot_dir = tmp_path / "output" / output_dirs[0]
    rerun_dir = tmp_path / "again"
    assert (
        main(
            [
                "daily",
                "--run-date",
                "2025-03-04",
                "--source",
                str(snapshot_dir),
                "--output",
                str(rerun_dir),
            ]
        )
        == 0
    )
    assert pq.read_table(rerun_dir / "20250304 time_registration_only").num_rows == 1


@pytest.mark.parametrize(
    "content",
    ['{"closed_states": "Lukket"}', '{"pattern": "x"}', '{"ignore_case": "no"}', "{"],
)
def test_rejects_invalid_settings(run, tmp_path, content):
    (tmp_path / "settings.json").write_text(content, encoding="utf-8")
    with pytest.raises(SystemExit):
        run("daily", "--settings", str(tmp_path / "settings.json"))
