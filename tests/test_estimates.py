"""Check that approximate task statistics stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest

from casewatch.analytics.task_statistics import (
    approx_active_cases,
    approx_task_durations,
)
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["ordinary", "odd", "empty"])
def source(request, data_dir, odd_tables, empty_tables):
    return {"ordinary": data_dir / "sf0.1", "odd": odd_tables, "empty": empty_tables}[
        request.param
    ]


def test_active_case_counts_are_within_five_percent(spark, source):
    sql = """
        SELECT year(startdato) * 12 + month(startdato), list(sagsuuid)
        FROM case_tasks WHERE sagsuuid IS NOT NULL AND startdato IS NOT NULL GROUP BY ALL
    """
    keys_by_month = dict(fetch_sql_rows(source, sql))
    rows = approx_active_cases(spark, source).collect()
    actual_by_month = {
        row.month_start.year * 12 + row.month_start.month: row for row in rows
    }
    assert actual_by_month.keys() == keys_by_month.keys()
    for month, row in actual_by_month.items():
        assert (row.month_start.day, row.task_rows) == (1, len(keys_by_month[month]))
        for estimate, window_months in ((row.cases, 1), (row.cases_12m, 12)):
            exact = len(
                {
                    key
                    for lag in range(window_months)
                    for key in keys_by_month.get(month - lag, ())
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_duration_quantile_rank_error_is_within_one_percent(spark, source):
    sql = """
        SELECT lower(trim(titel, ' ')), list(days ORDER BY days)
        FROM (SELECT titel, afsluttetdato::DATE - startdato::DATE AS days FROM case_tasks) WHERE days >= 0 GROUP BY ALL
    """
    durations_by_title = dict(fetch_sql_rows(source, sql))
    actual_by_title = {
        row.title: row for row in approx_task_durations(spark, source).collect()
    }
    assert actual_by_title.keys() == durations_by_title.keys()
    for title, durations in durations_by_title.items():
        row, tolerance = actual_by_title[title], 0.01 * len(durations) + 1
        assert (row.tasks, row.max_days) == (len(durations), durations[-1])
        assert row.p50_days <= row.p90_days <= row.p99_days
        for quantile, estimate in (
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(durations)
                <= max_rank + tolerance
            )
