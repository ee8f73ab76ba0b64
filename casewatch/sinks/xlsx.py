"""Read and write the ZIP container of an Office Open XML (ECMA-376) workbook with one sheet and one table."""

import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext

# Default name of the first sheet in the Danish locale.
SHEET_NAME = "Ark1"
# Opening and closing tags around a cell value.
TEXT_CELL = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
DATE_CELL = ('<c s="1"><v>', "</v></c>")
EMPTY_CELL = "<c/>"

_MAX_COLUMN_WIDTH = 255
_BLOCK_BYTES = 2**20
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_PART_TYPES = {
    "workbook": "sheet.main",
    "worksheets/sheet1": "worksheet",
    "styles": "styles",
    "tables/table1": "table",
}
_STYLES = (
    f'<styleSheet xmlns="{_MAIN_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd-mm-yyyy"/></numFmts>'
    '<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def zip_rows(
    uri: str,
    title: str,
    widths: Mapping[str, int],
    table_name: str,
    rows_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's XML rows to workbooks and yield manifest entries. A single null produces an empty workbook.

    Each file is written to a temporary path and renamed once complete. Task retries reuse the same final names.
    """
    filesystem, folder = fs.FileSystem.from_uri(uri)
    for file_index, chunks in groupby(
        _split_batches_by_file(batches, rows_per_file), key=itemgetter(0)
    ):
        file_name = (
            f"{title}-{TaskContext.get().partitionId():05d}-{file_index:03d}.xlsx"
        )
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=_BLOCK_BYTES) as file:
            row_count = write_workbook(
                file, (rows.drop_null() for _, rows in chunks), widths, table_name
            )
        filesystem.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch({"file_name": [file_name], "row_count": [row_count]})


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[int, pa.Array]]:
    """Split batches at file boundaries, yielding `(file_index, chunk)` pairs."""
    rows_emitted = 0
    for rows in (batch.column(0) for batch in batches):
        while len(rows):
            file_index, rows_in_file = divmod(rows_emitted, rows_per_file)
            chunk = rows[: rows_per_file - rows_in_file]
            rows = rows[rows_per_file - rows_in_file :]
            rows_emitted += len(chunk)
            yield file_index, chunk


def unzip_rows(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the workbooks named in `batches` and yield their row XML, skipping the header rows."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    for file_name in chain.from_iterable(batch.column(0) for batch in batches):
        with filesystem.open_input_file(
            f"{folder}/{file_name}"
        ) as file, zipfile.ZipFile(file).open(_SHEET_PART) as sheet:
            remainder, rows_to_skip = b"", 1
            while block := sheet.read(_BLOCK_BYTES):
                *rows, remainder = (remainder + block).split(b"</row>")
                if rows:
                    yield pa.record_batch(
                        {"markup": pa.array(rows[rows_to_skip:], pa.string())}
                    )
                    rows_to_skip = 0


def write_workbook(
    file: BinaryIO, rows: Iterable[pa.Array], widths: Mapping[str, int], table_name: str
) -> int:
    """Stream arrays of `<row>` elements to a workbook and return the row count. Headers are the keys of `widths`."""
    columns_xml = "".join(
        f'<col min="{column_no}" max="{column_no}" width="{min(width, _MAX_COLUMN_WIDTH)}" customWidth="1"/>'
        for column_no, width in enumerate(widths.values(), start=1)
    )
    header_xml = "".join(escape(header).join(TEXT_CELL) for header in widths)
    row_count = 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open(_SHEET_PART, "w", force_zip64=True) as sheet:
            sheet.write(
                f'<worksheet xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><cols>{columns_xml}</cols>'.encode()
            )
            sheet.write(f"<sheetData><row>{header_xml}</row>".encode())
            for chunk in rows:
                sheet.write(
                    pc.binary_join(
                        pa.ListArray.from_arrays([0, len(chunk)], chunk), ""
                    )[0].as_buffer()
                )
                row_count += len(chunk)
            sheet.write(
                b'</sheetData><tableParts count="1"><tablePart r:id="table"/></tableParts></worksheet>'
            )
        for name, content in _build_supporting_parts(
            list(widths), row_count, table_name
        ).items():
            archive.writestr(name, content)
    return row_count


def _build_supporting_parts(
    headers: list[str], row_count: int, table_name: str
) -> dict[str, str]:
    # The table range must include at least one row below the header.
    table_range = f"A1:{_column_letters(len(headers))}{max(row_count, 1) + 1}"
    columns_xml = "".join(
        f'<tableColumn id="{n}" name={quoteattr(name)}/>'
        for n, name in enumerate(headers, start=1)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}.xml" '
        f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in _PART_TYPES.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides_xml}</Types>"
        ),
        "_rels/.rels": _render_relationships(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="worksheet"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _render_relationships(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/worksheets/_rels/sheet1.xml.rels": _render_relationships(
            table="../tables/table1.xml"
        ),
        "xl/styles.xml": _STYLES,
        "xl/tables/table1.xml": (
            f'<table xmlns="{_MAIN_NS}" id="1" name={quoteattr(table_name)} displayName={quoteattr(table_name)} '
            f'ref="{table_range}"><autoFilter ref="{table_range}"/><tableColumns count="{len(headers)}">{columns_xml}</tableColumns>'
            '<tableStyleInfo name="TableStyleMedium9" showRowStripes="1"/></table>'
        ),
    }


def _render_relationships(**targets: str) -> str:
    rels_xml = "".join(
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{rels_xml}</Relationships>'


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)
