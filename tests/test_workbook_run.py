"""End-to-end tests for the job that reads the source tables and publishes the two workbooks."""

import zipfile
from datetime import date
from xml.etree import ElementTree

import pytest

from casewatch.errors import TooManyFailuresError
from casewatch.functions.predicates import RuleSettings
from casewatch.jobs.retry import RetryPolicy
from casewatch.jobs.workbook_run import source_to_workbooks_run
from casewatch.sources.schemas import REPORT_SOURCES
from casewatch.sources.tables import CaseTables
from tests.comparison import bag
from tests.tables import case, detail, make_rule, task, write_tables

RUN_DATE = date(2025, 3, 4)
DEFAULT_EXPECTED_ROWS = [
    ("no_activity", None, 2),
    ("time_registration_only", "S-stalled", 1),
]


class FlakyDatabase:
    """Fake database that raises ConnectionError on the first `num_failures` connection attempts."""

    def __init__(self, source, num_failures: int):
        self._source = source
        self._refusals = num_failures

    def tables(self, spark):
        self._refusals -= 1
        if self._refusals >= 0:
            raise ConnectionError
        return {
            table: CaseTables(spark, self._source).read(table)
            for table in REPORT_SOURCES
        }


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    unnumbered_cases = [
        case("x", sagsnummer=None),
        case("y", sagsnummer=" ", tilstand="Afgjort"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("source"),
        building_cases=[
            case("stalled"),
            case("waiting"),
            *unnumbered_cases,
            case("noise", titel="TEST hal"),
        ],
        case_details=map(detail, ["stalled", "waiting", "x", "y", "noise"]),
        case_tasks=[
            task(1, "stalled"),
            task(2, "waiting", status="ÅBEN ", titel="Afventer svar"),
        ],
        exclusion_rules=[make_rule(1, "titel", "prefix", "test ")],
    )


def test_each_report_has_unique_title_and_table_name(spark, source, tmp_path):
    assert bag(source_to_workbooks_run(spark, source, tmp_path, RUN_DATE)) == bag(
        DEFAULT_EXPECTED_ROWS
    )
    table_name_by_file = {}
    for workbook in tmp_path.glob("*/*.xlsx"):
        with zipfile.ZipFile(workbook) as archive:
            table_name_by_file[workbook.name] = ElementTree.fromstring(
                archive.read("xl/tables/table1.xml")
            ).get("name")
    assert sorted(file_name.partition("-")[0] for file_name in table_name_by_file) == [
        "20250304 Sager kun med tidsregistreringsaktivitet",
        "20250304 Sager uden aktivitet eller kun med tidsbegrænsede aktiviteter",
    ]
    assert len(set(table_name_by_file.values())) == 2 and all(
        name.isidentifier() for name in table_name_by_file.values()
    )


def test_rule_settings_control_keywords_and_case_sensitivity(spark, source, tmp_path):
    custom_settings = RuleSettings(["Afsluttet", "Afgjort"], ["Åben"], "afventer")
    result_df = source_to_workbooks_run(
        spark, source, tmp_path, RUN_DATE, custom_settings
    )
    assert bag(result_df) == bag(
        [("no_activity", None, 1), ("time_registration_only", "S-waiting", 1)]
    )
    result_df = source_to_workbooks_run(
        spark, source, tmp_path, RUN_DATE, RuleSettings(ignore_case=False)
    )
    assert bag(result_df) == bag(
        [*DEFAULT_EXPECTED_ROWS, ("no_activity", "S-noise", 1)]
    )


def test_load_is_attempted_three_times_and_failed_rerun_preserves_workbooks(
    spark, source, tmp_path, caplog
):
    rules_source = {"exclusion_rules": source / "exclusion_rules.parquet"}
    published_df = source_to_workbooks_run(
        spark, rules_source, tmp_path, RUN_DATE, database=FlakyDatabase(source, 2)
    )
    assert (
        "try 2 of 3 failed: ConnectionError" in caplog.text
        and "try 3" not in caplog.text
    )

    assert source_to_workbooks_run(
        spark, rules_source, tmp_path, RUN_DATE, database=FlakyDatabase(source, 3)
    ).isEmpty()
    with pytest.raises(TooManyFailuresError):
        strict_policy = RetryPolicy(fail_when_exhausted=True)
        source_to_workbooks_run(
            spark,
            rules_source,
            tmp_path,
            RUN_DATE,
            database=FlakyDatabase(source, 3),
            retry=strict_policy,
        )
    assert bag(published_df) == bag(DEFAULT_EXPECTED_ROWS)
