"""Parse the first sheet of an .xlsx workbook into records of strings."""

import io
import posixpath
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from txnlens.sources.delimited import UnreadableFile

# IDs of the built-in date and time formats in ECMA-376, including the East Asian formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Quoted or escaped literals and modifiers such as [Red] don't indicate the value's type.
_FORMAT_DECORATION = r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]'
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


def read_first_sheet(content: bytes) -> tuple[list[list[str | None]], list[int]]:
    """Return the header and data records, and each column's date cell count (header excluded)."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows, date_counts = _Workbook(archive).first_sheet()
    # Corrupt archives raise many exception types, and one bad upload must not fail the others.
    except Exception as error:
        raise UnreadableFile(f"not a complete workbook ({error})") from error
    if 1 not in rows:
        raise UnreadableFile("there is no header")
    columns = range(1, max(rows[1]) + 1)
    header = [rows[1].get(column, "") for column in columns]
    records = [
        [rows[row].get(column) for column in columns] if row in rows else []
        for row in range(2, max(rows) + 1)
    ]
    return [header, *records], [date_counts[column] for column in columns]


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        workbook_part = self._links("")["officeDocument"]
        workbook = self._xml(workbook_part)
        rels = self._links(workbook_part)
        sheet = workbook.find("{*}sheets/{*}sheet")
        self.sheet_part = rels[
            next(v for k, v in sheet.attrib.items() if k.endswith("}id"))
        ]
        is_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        self.day_zero = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
        self.strings = [_text(item) for item in self._xml(rels.get("sharedStrings"))]
        self.date_styles = _date_styles(self._xml(rels.get("styles")))

    def _xml(self, part: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part) if part else "<absent/>")

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels

    def first_sheet(self) -> tuple[dict[int, dict[int, str]], Counter]:
        rows, date_counts, row_no = {}, Counter(), 0
        for _, row in ElementTree.iterparse(self.archive.open(self.sheet_part)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            for cell in row.findall(f"{namespace}c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if row_no > _MAX_ROWS or column_no > _MAX_COLUMNS:
                    raise ValueError("a cell lies outside the largest possible sheet")
                text, is_date = self._value(cell, namespace)
                if text:
                    rows.setdefault(row_no, {})[column_no] = text
                    date_counts[column_no] += is_date and row_no > 1
            row.clear()
        return rows, date_counts

    def _value(
        self, cell: ElementTree.Element, namespace: str
    ) -> tuple[str | None, bool]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.findall(f"{namespace}is"))), False
        if not raw_value or cell_type in ("str", "e"):
            return raw_value, False
        if cell_type == "s":
            return self.strings[int(raw_value)], False
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE", False
        if cell_type == "d":
            return datetime.fromisoformat(raw_value).strftime("%Y-%m-%d %H:%M:%S"), True
        if cell.get("s", "0") in self.date_styles:
            seconds = int((Decimal(raw_value) * 86400).to_integral_value(ROUND_HALF_UP))
            try:
                return (self.day_zero + timedelta(seconds=seconds)).isoformat(" "), True
            except OverflowError:
                pass
        return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f"), False


def _text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, skipping phonetic guides and decoding escapes such as _x000D_."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    text = "".join(
        node.text or "" for run in runs for node in run if node.tag.endswith("}t")
    )
    escape_re = r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_"
    return (
        re.sub(escape_re, lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that format numbers as dates or times."""
    is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = re.sub(
            _FORMAT_DECORATION, "", custom_format.get("formatCode", "").lower()
        )
        is_date[custom_format.get("numFmtId")] = bool(re.search("[ymdhs]", format_code))
    format_ids = (style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
