"""Check that every exact query returns the same columns and rows as the reference SQL file next to its code."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from casewatch.catalog import QUERIES, load_reference_sql
from tests.comparison import assert_matches_sql
from tests.settings import LARGE_DATA_SETTINGS, configured


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def comparisons(
    request, spark, data_dir, odd_tables, empty_tables
) -> dict[str, Future]:
    """Compare the selected queries on one dataset concurrently, since a single query leaves most cores idle."""
    source = {
        "ordinary": data_dir / "sf0.01",
        "odd": odd_tables,
        "empty": empty_tables,
    }[request.param]
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name: str) -> None:
        query = QUERIES[name]
        row_count = assert_matches_sql(
            query(spark, source), source, load_reference_sql(query)
        )
        assert row_count > 0 or source is empty_tables

    settings = LARGE_DATA_SETTINGS if source is odd_tables else {}
    with configured(spark, settings), ThreadPoolExecutor(
        4
    ) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare, name
            )
            for name in selected
        }


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_reference_sql(query)]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
