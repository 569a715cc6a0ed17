"""Decode an uploaded CSV file and parse it into records."""

import csv
import io
import re
import sys

# Tried in order. Latin-1 can decode any byte sequence, so it is the fallback.
ENCODINGS = ("utf-8", "gbk", "latin-1")

# Decoded text never contains lone surrogates, so these sentinels can't collide with the data.
_END, _MASKED_CR = "\ud800", "\ud801"


class UnreadableFile(ValueError):
    """Raised when a file can't be parsed as a table in the format its extension indicates."""


def decode(content: bytes) -> tuple[str, str]:
    """Return the first encoding that decodes the content, and the text with any BOM removed."""
    for encoding in ENCODINGS[:-1]:
        try:
            return encoding, content.decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
    return ENCODINGS[-1], content.decode(ENCODINGS[-1])


def split_records(text: str) -> list[list[str]]:
    """Parse the header and data records, skipping empty lines. Only LF and CRLF end a record."""
    csv.field_size_limit(sys.maxsize)
    text, masked_cr_count = re.subn(r"\r(?!\n)", _MASKED_CR, text)
    records = [
        cells
        for cells in csv.reader(io.StringIO(f"{text}\n{_END}", newline=""))
        if cells
    ]
    # If a quote is unclosed, the appended sentinel line is parsed as part of the quoted field.
    if records.pop() != [_END]:
        raise UnreadableFile("a quote is never closed")
    if not records:
        raise UnreadableFile("there is no header")
    if max(map(len, records)) > len(records[0]):
        raise UnreadableFile("a record is longer than the header")
    if masked_cr_count:
        return [[cell.replace(_MASKED_CR, "\r") for cell in cells] for cells in records]
    return records
