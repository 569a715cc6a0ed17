"""Whitespace normalization, null markers and string conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, regexp_replace, rint, trim, when
from pyspark.sql.types import DataType

from txnlens.functions.columns import is_floating

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets, databases and DataFrame libraries write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single ASCII space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def missing_to_null(cell: Column) -> Column:
    """Replace values that exactly match one of ``NULL_MARKERS`` with null."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value for display: a long ID stored as a double is 12345678.0, not 1.2345678E7."""
    if not is_floating(data_type):
        return value.cast("string")
    is_integral = (value == rint(value)) & (F.abs(value) < 1e16)
    return when(is_integral, value.cast("decimal(17,1)").cast("string")).otherwise(
        value.cast("string")
    )
