"""Tests for the physical plan properties that affect performance on large tables."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from casewatch.catalog import QUERIES
from casewatch.plans.reports import TIME_REGISTRATION_ONLY, find_reported_cases
from casewatch.sources.tables import CaseTables

pytestmark = pytest.mark.usefixtures("as_if_large")

EXPECTED_SHUFFLES = {
    "exclusion_filter": 0,
    "case_date_coercion": 0,
    "all_tasks_match": 1,
    "case_verdicts": 1,
    "dormant_cases": 1,
    "idle_or_deadline_only_cases": 1,
    "near_miss_cases": 1,
    "null_hidden_cases": 1,
    "state_conflicts": 1,
    "task_match_counts": 1,
    "text_rule_differences": 1,
    "undated_or_taskless_cases": 1,
}
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "output" not in inspect.signature(query).parameters
    and ".models." not in query.__module__
]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_find_reported_cases_uses_one_scan_per_table_and_one_shuffle(spark, odd_tables):
    tables = CaseTables(spark, odd_tables)
    plan = explain_plan(
        find_reported_cases(tables, [TIME_REGISTRATION_ONLY], tables.rules)
    )
    operators = parse_plan_operators(plan)
    assert [
        operators.count(operator)
        for operator in ("Scan", "Exchange", "HashAggregate", "Sort")
    ] == [3, 1, 2, 0]
    assert "Join" not in plan
    assert "IsNull(afslutningsdato)" in plan and "StringStartsWith(status,I)" in plan
    assert not re.search(
        r"ReadSchema: .*(sagsdato|sagsadresse|task_id|startdato)", plan
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_plan_has_no_cartesian_product_broadcast_or_python_udf(
    spark, odd_tables, name
):
    operators = parse_plan_operators(explain_plan(QUERIES[name](spark, odd_tables)))
    assert "Scan" in operators
    assert not [
        operator
        for operator in operators
        if re.search("Cartesian|Broadcast|Python|Pandas", operator)
    ]
    if name in EXPECTED_SHUFFLES:
        assert operators.count("Exchange") == EXPECTED_SHUFFLES[name]


def test_rule_audit_evaluates_rules_once_per_row(spark, odd_tables):
    assert (
        explain_plan(QUERIES["exclusion_rule_audit"](spark, odd_tables)).count(
            "skabelon"
        )
        == 1
    )
