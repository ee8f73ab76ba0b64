"""Tests for source schema validation, table locations and snapshot completeness."""

import uuid
from datetime import date

import duckdb
import pytest

from casewatch.errors import BusinessError, IncompleteOutputError, SchemaError
from casewatch.sources.schemas import DETAILS, REVIEWS, conform_to_schema
from casewatch.sources.tables import CaseTables
from tests.tables import write_file, write_tables

RUN_DATE = date(2025, 3, 4)


def test_conform_to_schema_normalizes_column_case_order_and_type_width(spark):
    schema = "Extra string, IS_NOISE boolean, SagsUUID string, review_id int"
    conformed_df = conform_to_schema(
        spark.createDataFrame([("x", True, "k", 7)], schema), REVIEWS
    )
    assert conformed_df.dtypes == [
        ("review_id", "bigint"),
        ("sagsuuid", "string"),
        ("is_noise", "boolean"),
    ]
    assert conformed_df.collect() == [(7, "k", True)]


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="column review_id is string, not bigint; column is_noise is missing",
    ):
        conform_to_schema(
            spark.createDataFrame([], "review_id string, sagsuuid string"), REVIEWS
        )


def test_schema_is_revalidated_after_table_is_overwritten(spark, tmp_path):
    assert CaseTables(spark, write_tables(tmp_path)).cases.count() == 0
    write_file(tmp_path / "building_cases.parquet", DETAILS, [])
    with pytest.raises(SchemaError):
        CaseTables(spark, tmp_path).read("building_cases")


def test_missing_location_or_files_error_includes_table_name(spark, tmp_path):
    with pytest.raises(BusinessError, match="no location for case_details"):
        CaseTables(spark, {}).read(DETAILS)
    with pytest.raises(BusinessError, match="no Parquet files at .*case_details"):
        CaseTables(spark, tmp_path).read(DETAILS)


def test_rejects_snapshot_without_completion_marker(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        CaseTables(spark, write_tables(tmp_path / "20250304 snapshot")).read(DETAILS)
