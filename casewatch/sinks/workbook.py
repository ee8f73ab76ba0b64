"""Excel report output with native date cells, a filterable table and auto-fitted column widths.

Spark has no built-in XLSX writer. Column widths and cell XML are computed in Spark, so each task only
zips its own partition. A small, single-partition report produces one workbook; larger ones produce several.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casewatch import files
from casewatch.functions.dates import DAY_FIRST_FORMAT, format_day_first
from casewatch.functions.text import null_if_empty
from casewatch.operators.ranges import constant_array
from casewatch.plans.layout import DATE_COLUMNS, HEADINGS, compute_column_widths
from casewatch.session import materialize, get_shuffle_partitions
from casewatch.sinks import xlsx
from casewatch.sinks.report_folder import ReportFormat, dated_name

# Excel serial dates count 1900-01-01 as day 1 and incorrectly treat 1900 as a leap year.
_EXCEL_EPOCH = date(1900, 1, 1)
_EXCEL_LEAP_BUG_SERIAL = 60

# Pickle the xlsx module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def _escape_control_char(character: str) -> str:
    """Return the OOXML `_xHHHH_` escape for a character, since XML disallows most control characters."""
    return f"_x{ord(character):04X}_"


_XML_ESCAPE_PATTERN = r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"} | {
    chr(n): _escape_control_char(chr(n)) for n in (*range(32), 0xFFFE, 0xFFFF)
}


@dataclass(frozen=True)
class Workbook(ReportFormat):
    """Writes `.xlsx` files and a JSON Lines manifest. Empty strings are read back as null."""

    rows_per_file: int = 250_000
    file_title: str = "part"
    table_name: str = "Sager"

    def titled(self, run_date: date, title: str) -> "Workbook":
        return replace(
            self,
            file_title=dated_name(run_date, title),
            table_name=re.sub(r"\W+|^(?=\d)", "_", title),
        )

    def write(self, df: DataFrame, folder: str) -> None:
        spark, df = df.sparkSession, materialize(df)
        column_stats = compute_column_widths(
            df, {header: header for header in df.columns}
        ).collect()
        if column_stats[0].row_count:
            cells = [
                (_date_cell if name in DATE_COLUMNS else _text_cell)(
                    F.col(HEADINGS[name])
                )
                for name in HEADINGS
            ]
            xml_rows = df.select(F.concat(F.lit("<row>"), *cells, F.lit("</row>")))
        else:
            xml_rows = spark.range(1, numPartitions=1).select(
                F.lit(None).cast("string")
            )
        widths = {column.header: column.width for column in column_stats}
        output_uri = files.qualified_uri(spark, folder)
        zip_rows = partial(
            xlsx.zip_rows,
            output_uri,
            self.file_title,
            widths,
            self.table_name,
            self.rows_per_file,
        )
        files.writer_with_success_marker(
            xml_rows.mapInArrow(zip_rows, "file_name string, row_count long")
        ).json(folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        manifest = spark.read.schema("file_name string").json(
            folder, pathGlobFilter="*.json"
        )
        # The manifest is tiny, so without repartitioning Spark would read every workbook in one task.
        repartitioned = manifest.repartition(
            min(len(manifest.inputFiles()), get_shuffle_partitions(spark))
        )
        xml_rows = repartitioned.mapInArrow(
            partial(xlsx.unzip_rows, files.qualified_uri(spark, folder)),
            "markup string",
        )
        cells = xml_rows.select(
            _extract_cell_texts(F.col("markup")).alias("cells")
        ).select(
            *[
                F.col("cells")[index].alias(header)
                for index, header in enumerate(HEADINGS.values())
            ]
        )
        return cells.withColumns(
            {
                HEADINGS[name]: _parse_date_cell(F.col(HEADINGS[name]))
                for name in DATE_COLUMNS
            }
        )


def _wrap_cell(content: Column, tags: tuple[str, str]) -> Column:
    return F.coalesce(
        F.concat(F.lit(tags[0]), content, F.lit(tags[1])), F.lit(xlsx.EMPTY_CELL)
    )


def _text_cell(text: Column) -> Column:
    text = F.regexp_replace(
        null_if_empty(text), "_(?=x[0-9A-Fa-f]{4})", _escape_control_char("_")
    )
    return _wrap_cell(
        _replace_matches(text, _XML_ESCAPE_PATTERN, _XML_ESCAPES), xlsx.TEXT_CELL
    )


def _extract_cell_texts(row_xml: Column) -> Column:
    """Extract and unescape the cell values from row XML rendered by this module."""
    unescape_map = {escaped: char for char, escaped in _XML_ESCAPES.items()} | {
        _escape_control_char("_"): "_"
    }
    contents = F.regexp_extract_all(
        row_xml, F.lit(f"{xlsx.EMPTY_CELL}|>([^<]*+)</[tv]>"), 1
    )
    return F.transform(
        contents,
        lambda text: _replace_matches(
            null_if_empty(text), r"&\w+;|_x\w{4}_", unescape_map
        ),
    )


def _replace_matches(
    text: Column, pattern: str, replacements: Mapping[str, str]
) -> Column:
    """Replace each match of `pattern` with its entry in `replacements`, in a single left-to-right pass."""
    lookup = F.map_from_arrays(
        constant_array(replacements, StringType()),
        constant_array(replacements.values(), StringType()),
    )
    parts = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda segment, match: F.concat_ws(
            "", segment, F.try_element_at(lookup, match)
        ),
    )
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def _date_cell(value: Column) -> Column:
    """Render a date cell, falling back to text for dates before the Excel epoch."""
    days = F.datediff(value, F.lit(_EXCEL_EPOCH)) + 1
    serial = days + (days >= _EXCEL_LEAP_BUG_SERIAL).cast("int")
    return F.when(
        days > 0, _wrap_cell(serial.cast("string"), xlsx.DATE_CELL)
    ).otherwise(_text_cell(format_day_first(value)))


def _parse_date_cell(cell: Column) -> Column:
    serial = cell.try_cast("int")
    days = serial - (serial > _EXCEL_LEAP_BUG_SERIAL).cast("int")
    return F.coalesce(
        F.date_add(F.lit(_EXCEL_EPOCH), days - 1), F.to_date(cell, DAY_FIRST_FORMAT)
    )
