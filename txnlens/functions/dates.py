"""Column expressions that parse exported date formats into epoch microseconds.

A date string is matched once against all supported formats and normalized to
``year|month|day|clock|half|zone``. Trying formats in turn would throw an exception per mismatch.
Functions that reference their input many times take a column name, so that the caller computes
that input once; ``operators.dates`` composes them.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    regexp_replace,
    split,
    when,
)

from txnlens.functions.numbers import NUMBER_PATTERN

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# Dates outside this range are rejected: tools with nanosecond timestamps can't represent them.
FIRST_DAY, LAST_DAY = "1677-09-21", "2262-04-11"

_PLACEHOLDER_PATTERNS = {
    "year": ("year", r"\d{4}"),
    "month": ("month", r"1[0-2]|0?[1-9]"),
    "name": ("month", f"(?i:{'|'.join(MONTH_ABBREVIATIONS)})"),
    "day": ("day", r"[12]\d|3[01]|0?[1-9]"),
    "clock": ("clock", r"(?:2[0-3]|[01]?\d):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"),
    "clock12": ("clock", r"(?:1[0-2]|0?\d):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"),
    "half": ("half", "AM|PM"),
    "zone": ("zone", r"Z|[+-]\d\d:\d\d"),
}
_DATE_PARTS = ("year", "month", "day", "clock", "half", "zone")

_MONTH_FIRST_FORMATS = ("<month>/<day>/<year>", "<month>-<day>-<year>")
_DAY_FIRST_FORMATS = ("<day>/<month>/<year>", "<day>-<month>-<year>")
_UNAMBIGUOUS_FORMATS = (
    "<year>[-/.]<month>[-/.]<day>",
    "<year>-<month>",
    "<name> <day>, <year>",
    "<day>-<name>-<year>",
)
_TIME_FORMAT = "(?:[ T](?:<clock><zone>?|<clock12> <half>))?"

_LEADING_WHITESPACE_PATTERN = r"\A\p{IsWhite_Space}*+"
_ABOVE_TWELVE_PATTERN = r"(?:1[3-9]|[2-9]\d)"
_COMPACT_DATE_PATTERN = (
    r"\A(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
    r"(?:(?:0[1-9]|1[0-2])(?:(?:0[1-9]|[12]\d|3[01])(?:(?:[01]\d|2[0-3])(?:[0-5]\d){0,2})?)?)?\z"
)


def _select_by_date_order(
    day_first: bool | Column, build_expr: Callable[[bool], Column]
) -> Column:
    if isinstance(day_first, bool):
        return build_expr(day_first)
    return when(day_first, build_expr(True)).otherwise(build_expr(False))


def parse_common_timestamp(text: Column, day_first: bool | Column) -> Column:
    """Parse the two formats that nearly all exports use; return null for anything else.

    This fast path matches the full parser on plain ISO and a/b/yyyy text, at a third of the cost.
    """
    year = r"(?:19|20)\d\d"
    month = _PLACEHOLDER_PATTERNS["month"][1]
    day = _PLACEHOLDER_PATTERNS["day"][1]
    time = _PLACEHOLDER_PATTERNS["clock"][1]

    def slash_date_to_iso(is_day_first: bool) -> Column:
        first, second = (day, month) if is_day_first else (month, day)
        replacement = "$3-$2-$1" if is_day_first else "$3-$1-$2"
        is_match = text.rlike(rf"\A(?:{first})/(?:{second})/{year}(?: {time})?\z")
        return when(is_match, regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", replacement))

    reformatted = _select_by_date_order(day_first, slash_date_to_iso)
    is_iso = text.rlike(rf"\A{year}-\d\d-\d\d(?:[ T]{time})?\z")
    return when(is_iso, text).otherwise(reformatted).try_cast("timestamp_ntz")


def _normalize_date_text(text: Column, formats: Sequence[str]) -> Column:
    """Return the pipe-delimited parts from the first matching format, all empty if none matches."""
    template = rf"\A(?:(?:{'|'.join(formats)}){_TIME_FORMAT}|(?s:.*+))\z"
    group_refs = defaultdict(str)
    for group_no, placeholder in enumerate(re.findall(r"<(\w+)>", template), start=1):
        group_refs[_PLACEHOLDER_PATTERNS[placeholder][0]] += f"${group_no}"
    pattern = re.sub(
        r"<(\w+)>", lambda match: f"({_PLACEHOLDER_PATTERNS[match[1]][1]})", template
    )
    return regexp_replace(
        text, pattern, "|".join(group_refs[part] for part in _DATE_PARTS)
    )


def extract_date_parts(text: Column, day_first: bool | Column) -> Column:
    """Split a date string into an array of year, month, day, time, AM/PM marker and UTC offset.

    ``day_first`` is only a preference: 13/01/2026 is in January under either order.
    """

    def normalize(is_day_first: bool) -> Column:
        ambiguous = (
            _DAY_FIRST_FORMATS + _MONTH_FIRST_FORMATS
            if is_day_first
            else _MONTH_FIRST_FORMATS + _DAY_FIRST_FORMATS
        )
        return _normalize_date_text(text, ambiguous + _UNAMBIGUOUS_FORMATS)

    return split(_select_by_date_order(day_first, normalize), r"\|")


def written_micros(parts_col: str) -> Column:
    """Convert the output of ``extract_date_parts`` to epoch microseconds, applying UTC offsets."""
    year, month, day, time, am_pm, zone = (
        f"get({parts_col}, {i})" for i in range(len(_DATE_PARTS))
    )
    month_no = f"find_in_set(lower({month}), '{','.join(MONTH_ABBREVIATIONS)}')"
    iso = f"""concat(
        {year}, '-', if(length({month}) = 3, string({month_no}), {month}),
        '-', if({day} = '', '1', {day}),
        ' ', if({time} = '', '0:00', {time}), if(length({time}) <= 5, ':00', ''),
        if({zone} = '', 'Z', {zone}))"""
    hour_adjustment = (
        f"if({am_pm} = '', 0, if({am_pm} = 'PM', 12, 0) - if({time} LIKE '12%', 12, 0))"
    )
    return expr(
        f"""CASE WHEN {year} <> ''
            THEN unix_micros(try_cast({iso} AS timestamp_ltz)) + {hour_adjustment} * 3600000000 END"""
    )


def is_number(text: Column) -> Column:
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


class ExactNumber(NamedTuple):
    """Names of the columns that represent an arbitrary-precision number.

    ``digits`` holds the significant digits, ``point`` of which precede the decimal point. ``fixed``
    holds the same digits zero-padded, so that the decimal point always follows the twentieth.
    """

    digits: str
    point: str
    fixed: str
    negative: str

    def stages(self, text_col: str) -> list[dict[str, Column]]:
        """Return projections that parse a string into these columns; null unless below 1e20."""
        mantissa = f"substring_index(lower({text_col}), 'e', 1)"
        exponent = f"if(contains(lower({text_col}), 'e'), substring_index(lower({text_col}), 'e', -1), '0')"
        scale = f"if(contains({text_col}, '.'), length({mantissa}) - instr({text_col}, '.'), 0)"
        raw_point = f"length({self.digits}) - {scale} + double({exponent})"
        # Clamping is safe: every magnitude below 1e-20 is less than a microsecond.
        point = expr(
            f"if({self.digits} = '', 0, int(greatest(least({raw_point}, 21), -20)))"
        )
        padding = f"repeat('0', 20 - {self.point})"
        digits = expr(f"trim(LEADING '0' FROM translate({mantissa}, '+-.', ''))")
        return [
            {self.digits: when(is_number(col(text_col)), digits)},
            {self.point: when(isnotnull(self.digits), point)},
            {
                self.fixed: expr(
                    f"if({self.point} <= 20, {padding} || {self.digits} || repeat('0', 36), NULL)"
                ),
                self.negative: expr(
                    f"startswith({text_col}, '-') AND {self.digits} <> ''"
                ),
            },
        ]

    def _ends_by(self, position: str) -> str:
        return f"length(trim(TRAILING '0' FROM {self.fixed})) <= {position}"

    def compact_micros(self) -> Column:
        """Parse the number as yyyy[MM[dd[HH[mm[ss]]]]] with a year from 1678 to 2261."""
        integer_part = expr(f"substr({self.fixed}, 21 - {self.point}, {self.point})")
        padded = concat(
            integer_part, expr(f"substr('00000101000000', {self.point} + 1)")
        )
        iso = regexp_replace(padded, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6Z")
        is_non_negative_int = expr(f"NOT {self.negative} AND {self._ends_by('20')}")
        micros = F.unix_micros(iso.try_cast("timestamp_ltz"))
        return when(
            is_non_negative_int & integer_part.rlike(_COMPACT_DATE_PATTERN), micros
        )

    def unix_micros(self) -> Column:
        """Parse the number as Unix time, inferring the unit from its integer digit count.

        9-11 digits are seconds, 12-14 milliseconds, 15-17 microseconds and 18-20 nanoseconds.
        """
        cutoff = f"35 - int({self.point} DIV 3) * 3"
        micros = f"bigint(left({self.fixed}, {cutoff}))"
        floored = f"if({self.negative}, -{micros} - if({self._ends_by(cutoff)}, 0, 1), {micros})"
        return expr(f"CASE WHEN {self.point} BETWEEN 9 AND 20 THEN {floored} END")

    def serial_micros(self) -> Column:
        """Parse the number as an Excel serial date (days since 1899-12-30; 25569 is 1970-01-01).

        A day has 27 / 3125 * 1e13 microseconds, so beyond the thirteenth decimal place it only
        matters how many 27ths the remainder holds. As a decimal, j / 27 repeats the three digits
        of 37 * j.
        """
        remainder = f"substr({self.fixed}, 34)"
        estimate = f"int(left({remainder}, 3)) DIV 37"
        threshold = (
            f"repeat(lpad(string({estimate} * 37), 3, '0'), length({remainder}))"
        )
        twenty_sevenths = f"greatest({estimate} - int({remainder} < {threshold}), 0)"
        return expr(
            f"""CASE WHEN {self.point} <= 7 AND NOT {self.negative} THEN
                (bigint(left({self.fixed}, 20)) - 25569) * 86400000000
                + (27 * bigint(substr({self.fixed}, 21, 13)) + {twenty_sevenths}) DIV 3125 END"""
        )


def to_timestamp(micros_col: str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; null outside the supported date range."""
    return expr(
        f"""CASE WHEN {micros_col} >= unix_date(DATE '{FIRST_DAY}') * 86400000000
                  AND {micros_col} < (unix_date(DATE '{LAST_DAY}') + 1) * 86400000000
            THEN TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * {micros_col} END"""
    )


def is_unambiguous_day_first(text: Column) -> Column:
    """Check whether the text starts with a/b/year where a is too large to be a month."""
    return text.rlike(
        rf"{_LEADING_WHITESPACE_PATTERN}{_ABOVE_TWELVE_PATTERN}[/-]\d\d?[/-]\d{{2,4}}(?!\d)"
    )


def is_unambiguous_month_first(text: Column) -> Column:
    """Check whether the text starts with a/b/year where b is too large to be a month."""
    return text.rlike(
        rf"{_LEADING_WHITESPACE_PATTERN}\d\d?[/-]{_ABOVE_TWELVE_PATTERN}[/-]\d{{2,4}}(?!\d)"
    )
