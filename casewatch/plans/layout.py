"""The nine case report columns and their display widths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from casewatch.functions.dates import DAY_FIRST_FORMAT, day
from casewatch.operators.joins import pair_rows
from casewatch.sources.schemas import CASE_KEY

# Report columns in output order, mapped to their display headers.
HEADINGS = {
    "sagsnummer": "Sagsnummer",
    "sagsdato": "Sagsdato",
    "afgoerelsesdato": "Afgørelsesdato",
    "afslutningsdato": "Afslutningsdato",
    "sagsadresse": "Sagsadresse",
    "sagsoverskrift": "Sagsoverskrift",
    "sagsart": "Sagsart",
    "sagsbehandler": "Sagsbehandler",
    "tilstand": "Tilstand",
}
REPORT_COLUMNS = tuple(HEADINGS)
DATE_COLUMNS = ("sagsdato", "afgoerelsesdato", "afslutningsdato")
SORT_COLUMN = "sagsnummer"
COLUMN_PADDING = 2


def select_case_columns(cases: DataFrame) -> DataFrame:
    return cases.select(
        CASE_KEY,
        F.trim("sagsnummer").alias("sagsnummer"),
        day("sagsdato").alias("sagsdato"),
        F.trim("titel").alias("sagsoverskrift"),
        F.trim("sagsbehandler_brugernavn").alias("sagsbehandler"),
        F.trim("tilstand").alias("tilstand"),
    )


def select_detail_columns(details: DataFrame) -> DataFrame:
    return details.select(
        CASE_KEY,
        day("afgoerelsedato").alias("afgoerelsesdato"),
        day("afslutningsdato").alias("afslutningsdato"),
        F.trim("sagsadresse").alias("sagsadresse"),
        F.trim("sagsart").alias("sagsart"),
    )


def build_report_rows(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join cases to details on the case key, returning the key and the report columns."""
    return pair_rows(
        select_case_columns(cases), select_detail_columns(details), CASE_KEY
    )


def display_length(df: DataFrame, column_name: str) -> Column:
    """Return each cell's displayed length in characters, or null if the value is null."""
    if isinstance(df.schema[column_name].dataType, DateType):
        return F.when(F.col(column_name).isNotNull(), len(DAY_FIRST_FORMAT))
    return F.length(F.col(column_name).cast("string"))


def widths_from_lengths(
    lengths: DataFrame, row_count: Column, headers: Mapping[str, str]
) -> DataFrame:
    """Return one row per column of `lengths`, with a width that fits its header and longest value."""
    width_structs = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(header).alias("header"),
            (F.greatest(F.max(name), F.lit(len(header))) + COLUMN_PADDING).alias(
                "width"
            ),
        )
        for column_no, (name, header) in enumerate(headers.items(), start=1)
    ]
    aggregated = lengths.agg(
        F.array(*width_structs).alias("columns"), row_count.alias("row_count")
    )
    return aggregated.select(F.inline("columns"), "row_count")


def compute_column_widths(
    df: DataFrame, headers: Mapping[str, str] = HEADINGS
) -> DataFrame:
    """Compute the column display widths and row count of any DataFrame in a single pass."""
    lengths = df.select(*[display_length(df, name).alias(name) for name in headers])
    return widths_from_lengths(lengths, F.count("*"), headers)
