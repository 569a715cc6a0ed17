"""Reading numbers from text. What isn't a number becomes null; nothing here raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, forall, lit, nanvl, regexp_replace, when
from pyspark.sql.types import DataType

from txnlens.functions.columns import is_floating, is_numeric, is_text

# An optional sign, ASCII digits with an optional decimal point, and an optional exponent. Spark's
# own cast is too permissive for exports: it accepts "5d" and "Infinity" as numbers.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Cell types from narrowest to widest. A column takes the widest type among its cells.
CELL_KINDS = ("empty", "integer", "decimal", "text")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse the entire string as a double, ignoring leading and trailing ASCII whitespace."""
    return when(text.rlike(rf"\A\s*+{NUMBER_PATTERN}\s*+\z"), text.cast("double"))


def extract_number(text: Column) -> Column:
    """Parse a number after stripping currency symbols, separators and units.

    Non-ASCII digits aren't stripped but make the result null, since dropping some digits would
    give a wrong amount. The integer part is limited to 308 digits to fit in a double.
    """
    stripped = regexp_replace(text, r"[^\p{Nd}.\-]+", "")
    decimal_pattern = r"-?(?:0*[0-9]{1,308}+(?:\.[0-9]*+)?|\.[0-9]++)"
    # A failing cast would throw an exception per row, so replace invalid values with "NaN" first.
    castable = regexp_replace(stripped, rf"\A(?!{decimal_pattern}\z).*", "NaN")
    return nanvl(castable.cast("double"), lit(None))


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert any column to double: cast numbers, use ``parse_number`` on strings, else null."""
    if is_floating(data_type):
        return finite_or_null(value.cast("double"))
    if is_numeric(data_type):
        return value.cast("double")
    return parse_number(value) if is_text(data_type) else lit(None).cast("double")


def _is_integer(cell: Column) -> Column:
    return cell.rlike(r"\A *+[+-]?[0-9]++ *+\z") & cell.try_cast("bigint").isNotNull()


def _is_decimal(cell: Column) -> Column:
    return cell.rlike(rf"\A *+{NUMBER_PATTERN} *+\z")


def _narrowest_kind(is_empty: Column, is_integer: Column, is_decimal: Column) -> Column:
    return when(is_empty, 0).when(is_integer, 1).when(is_decimal, 2).otherwise(3)


def infer_cell_kind(cell: Column) -> Column:
    """Return the ``CELL_KINDS`` index of the narrowest type that fits a string cell."""
    return _narrowest_kind(cell.isNull(), _is_integer(cell), _is_decimal(cell))


def infer_common_kind(cells: Column) -> Column:
    """Return the ``CELL_KINDS`` index of the narrowest type that fits every cell in an array.

    Cells must be non-null. Each check short-circuits on the first mismatch.
    """
    return _narrowest_kind(
        array_size(cells) == 0, forall(cells, _is_integer), forall(cells, _is_decimal)
    )
