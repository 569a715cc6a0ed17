"""Excel (.xlsx) export with one workbook per group of rows and native number and date cells.

Spark numbers the rows and serializes each to worksheet XML. Python tasks only stream that XML into
a ZIP archive, so a task holds one compressed workbook in memory at a time.
"""

import io
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    reduce,
    regexp_replace,
    replace,
    substring_index,
    url_encode,
    when,
)
from pyspark.sql.types import DataType

from txnlens.functions.columns import is_numeric, is_temporal, named
from txnlens.functions.numbers import finite_or_null
from txnlens.operators.scale import running_total
from txnlens.session import register_pickle_by_value
from txnlens.sources import filesystem

# A sheet has 2**20 rows, and the first is the header.
MAX_DATA_ROWS = 2**20 - 1

# Static parts of a single-sheet workbook (ECMA-376). Cell style 1 is the datetime format.
_SCHEMAS = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f'xmlns="{_SCHEMAS}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMAS}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
        <Default Extension="rels"
            ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Default Extension="xml" ContentType="application/xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/workbook.xml": f"""<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/>
        </Relationships>""",
    "xl/styles.xml": f"""<styleSheet {_SHEET_NAMESPACE}>
        <numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>
        <fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
        <fills count="2"><fill><patternFill patternType="none"/></fill>
            <fill><patternFill patternType="gray125"/></fill></fills>
        <borders count="1"><border/></borders>
        <cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs>
        <cellXfs count="2"><xf numFmtId="0" xfId="0"/>
            <xf numFmtId="164" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# Characters that are invalid in XML; XLSX escapes them as _xHHHH_.
_INVALID_XML_CODE_POINTS = [*range(9), 11, 12, *range(14, 32), 0xFFFE, 0xFFFF]
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    "\r": "&#13;",
    **{chr(code): f"_x{code:04X}_" for code in _INVALID_XML_CODE_POINTS},
}


def number_rows(
    df: DataFrame,
    group_by: str,
    order_by: str,
    suffix: str = "",
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Add ``part_no``, ``file_name`` and ``sheet_row`` columns; ``order_by`` must be unique.

    A group's workbooks are named ``<group><suffix>.xlsx``, ``<group><suffix>_2.xlsx`` and so on.
    """
    part_no = expr(f"int((sheet_row - 1) DIV {max_rows}) + 1")
    stem = url_encode(coalesce(named(group_by).cast("string"), lit("")))
    part_suffix = when(part_no > 1, format_string("_%d.xlsx", part_no)).otherwise(
        ".xlsx"
    )
    return running_total(df, order_by, lit(1), "sheet_row", [group_by]).withColumns(
        {
            "part_no": part_no,
            "file_name": concat(stem, lit(suffix), part_suffix),
            "sheet_row": (col("sheet_row") - 1) % max_rows + 2,
        }
    )


def write_workbooks(
    numbered_df: DataFrame, columns: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write workbooks lazily, returning a ``file_name`` and ``file_bytes`` row for each.

    A workbook is written when its row is evaluated. ``columns`` maps each header to a column in
    the output of ``number_rows``. Executors write through PyArrow, so ``output_dir`` must be on a
    file system that it supports. A retried task rewrites the same file.
    """
    spark = numbered_df.sparkSession
    output_dir = filesystem.make_folder(spark, output_dir)
    cells = [
        _cell_content_xml(named(name), numbered_df.schema[name].dataType)
        for name in columns.values()
    ]
    header_xml = _row_xml(lit(1), [_text(lit(header)) for header in columns])
    xml = concat_ws(
        "", when(col("sheet_row") == 2, header_xml), _row_xml(col("sheet_row"), cells)
    )
    width = len(columns)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(output_dir)
        for name, chunks in groupby(
            _iter_xml_chunks(batches), key=lambda chunk: chunk[0]
        ):
            content = _build_xlsx((rows_xml for _, rows_xml in chunks), width)
            temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
            with arrow_fs.open_output_stream(temp_path) as file:
                file.write(content)
            arrow_fs.move(temp_path, posixpath.join(root, name))
            yield pa.record_batch({"file_name": [name], "file_bytes": [content]})

    register_pickle_by_value()
    return (
        numbered_df.repartition("file_name")
        .sortWithinPartitions("file_name", "sheet_row")
        .select("file_name", xml.cast("binary").alias("xml"))
        .mapInArrow(write_partition, "file_name string, file_bytes binary")
    )


def _text(text: Column) -> Column:
    """Build the XML after a text cell's reference. Inline strings are never parsed as formulas."""
    escape_pattern = "[" + "".join(f"\\u{ord(char):04X}" for char in _ESCAPES) + "]|_x"
    escaped = reduce(
        lit([list(pair) for pair in _ESCAPES.items()]),
        regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_"),
        lambda acc, pair: replace(acc, pair[0], pair[1]),
    )
    safe_text = when(text.rlike(escape_pattern), escaped).when(text != "", text)
    return concat(
        lit(' t="inlineStr"><is><t xml:space="preserve">'), safe_text, lit("</t></is>")
    )


def _cell_content_xml(value: Column, data_type: DataType) -> Column:
    """Build the XML after the cell reference for a value of any type; null for an empty cell."""

    def build_number_xml(style: str, number: Column) -> Column:
        return concat(lit(f"{style}><v>"), number.cast("string"), lit("</v>"))

    if is_numeric(data_type):
        return build_number_xml("", finite_or_null(value))
    if not is_temporal(data_type):
        return _text(value.cast("string"))
    # Write dates before March 1900 as text: spreadsheet applications disagree on their serial
    # numbers and don't support earlier years.
    timestamp = value.cast("timestamp_ntz")
    since_excel_epoch = timestamp - expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'")
    serial_date = since_excel_epoch.cast("decimal(20,6)").cast("double") / 86400
    is_before_cutoff = timestamp < expr("TIMESTAMP_NTZ '1900-03-01 00:00:00'")
    timestamp_text = substring_index(timestamp.cast("string"), ".", 1)
    return when(is_before_cutoff, _text(timestamp_text)).otherwise(
        build_number_xml(' s="1"', serial_date)
    )


def _row_xml(row_no: Column, cell_contents: list[Column]) -> Column:
    row_ref = row_no.cast("string")
    cells = (
        concat(
            lit(f'<c r="{_column_letters(index)}'),
            row_ref,
            lit('"'),
            content,
            lit("</c>"),
        )
        for index, content in enumerate(cell_contents)
    )
    return concat_ws("", lit('<row r="'), row_ref, lit('">'), *cells, lit("</row>"))


def _column_letters(index: int) -> str:
    """Convert a zero-based column index to Excel letters: A, B, ..., Z, AA, AB and so on."""
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _iter_xml_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(file_name, xml)`` for each run of rows with the same file name within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        start = 0
        for name, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield name, b"".join(
                batch["xml"][start:stop].to_numpy(zero_copy_only=False)
            )
            start = stop


def _build_xlsx(xml_chunks: Iterable[bytes], width: int) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, xml in _FIXED_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_XML_DECLARATION + xml).encode())
        with archive.open(_SHEET_PART, "w") as sheet:
            # Widen the columns to fit a datetime, which would otherwise display as ###.
            cols_xml = (
                f'<cols><col min="1" max="{width}" width="20" customWidth="1"/></cols>'
            )
            sheet.write(
                f"{_XML_DECLARATION}<worksheet {_SHEET_NAMESPACE}>{cols_xml}<sheetData>".encode()
            )
            sheet.writelines(xml_chunks)
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()
