"""Ingest raw text exports of cases. Invalid lines never fail the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import files
from casewatch.functions.dates import coerce_date_column, format_day_first
from casewatch.functions.delimited import (
    field_value,
    is_well_formed_line,
    extract_leading_fields,
)
from casewatch.functions.text import null_if_empty
from casewatch.operators.changes import filter_new_rows
from casewatch.session import run_concurrently, materialize, resolve_output_dir
from casewatch.sinks.stored_table import StoredTable
from casewatch.sources.schemas import CASE_KEY, CASES, EXPORT_LINES, SCHEMAS
from casewatch.sources.tables import CaseTables, Source

CASE_COLUMNS = SCHEMAS[CASES].names
_UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a parse `outcome` and the six case columns, which are null unless the outcome is 'loaded'."""
    line = F.col("line_text")
    fields = F.col("fields")
    key = F.col(CASE_KEY)
    split_df = lines_df.withColumn("fields", extract_leading_fields(line)).withColumns(
        {
            name: field_value(F.get(fields, position))
            for position, name in enumerate(CASE_COLUMNS)
        }
    )
    outcome = (
        F.when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(~is_well_formed_line(fields, line, len(CASE_COLUMNS)), "malformed")
        .when(key == CASE_KEY, "header")
        .when(key.rlike(_UUID_PATTERN), "loaded")
        .otherwise("bad_key")
    )
    typed_df = coerce_date_column(
        split_df.withColumn("outcome", outcome).withColumn(CASE_KEY, F.lower(key)),
        "sagsdato",
    )
    case_cols = [
        F.when(F.col("outcome") == "loaded", F.col(name)).alias(name)
        for name in CASE_COLUMNS
    ]
    return typed_df.select(*lines_df.columns, "outcome", *case_cols)


def loaded_cases_table(spark: SparkSession, output: files.Location) -> StoredTable:
    return StoredTable(
        spark,
        files.child(output, "loaded_cases"),
        "line_id long, file_name string, sagsuuid string, sagsnummer string, sagsdato date, titel string, "
        "sagsbehandler_brugernavn string, tilstand string",
    )


def quarantine_table(spark: SparkSession, output: files.Location) -> StoredTable:
    return StoredTable(
        spark,
        files.child(output, "quarantine"),
        "line_id long, file_name string, line_text string, reason string",
    )


def case_export_ingest(
    spark: SparkSession, source: Source, output: files.Location | None = None
) -> DataFrame:
    """Append valid lines to the typed case table, quarantine invalid ones, and return every line's outcome.

    The load is idempotent: lines stored by an earlier run are skipped.
    """
    output = resolve_output_dir(spark, output)
    outcome = F.col("outcome")
    is_invalid = outcome.isin("malformed", "bad_key")
    lines_df = parse_lines(CaseTables(spark, source).read(EXPORT_LINES))
    parsed_df = materialize(
        lines_df.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
    )
    appends = [
        (loaded_cases_table(spark, output), parsed_df.filter(outcome == "loaded")),
        (
            quarantine_table(spark, output),
            parsed_df.filter(is_invalid).withColumn("reason", outcome),
        ),
    ]
    run_concurrently(spark, lambda args: _append_new_lines(*args), appends)
    return parsed_df.select("line_id", outcome, *CASE_COLUMNS)


def _append_new_lines(table: StoredTable, lines_df: DataFrame) -> None:
    table.add(filter_new_rows(lines_df, table.read(), "line_id", "file_name"))


def case_date_coercion(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the third field of each export line as a date and format it day-first.

    `coerced` flags values that failed to parse and were set to null.
    """
    date_field = F.trim(F.split_part(F.col("line_text"), F.lit(";"), F.lit(3)))
    raw_df = (
        CaseTables(spark, source)
        .read(EXPORT_LINES)
        .select("line_id", date_field.alias("sagsdato"))
    )
    return coerce_date_column(
        raw_df.withColumn("raw_date", null_if_empty(F.col("sagsdato"))), "sagsdato"
    ).select(
        "line_id",
        "raw_date",
        "sagsdato",
        format_day_first("sagsdato").alias("shown"),
        (F.col("raw_date").isNotNull() & F.col("sagsdato").isNull()).alias("coerced"),
    )
