"""Parse free-form dates: weekdays, full month names, ordinals, CJK dates and two-digit years.

Input is normalized with a sequence of regex replacements into a format that ``operators.dates``
supports, so both modules share the same calendar and day/month order. Input without a year and
month, such as a bare time, parses to null, so the result never depends on the job's run date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    transform,
    translate,
    when,
)

from txnlens.functions.columns import unique_column_name
from txnlens.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES, is_number
from txnlens.functions.text import normalize_whitespace
from txnlens.operators.dates import read_dates, with_day_order

# Full-width digits and punctuation, and their ASCII equivalents.
_WIDE = "０１２３４５６７８９：／－．，（）"
_NARROW = "0123456789:/-.,()"
_MONTH = f"({'|'.join(MONTH_ABBREVIATIONS)})"
_LONG_MONTH = (
    rf"(?<![a-z])(?={_MONTH})(?:{'|'.join(MONTH_NAMES)}|sept|[a-z]{{3}})(?![a-z])\.?"
)
_WEEKDAY = (
    r"\(?(?:\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b\.?"
    r"|(?:星期|周|礼拜)[一二三四五六日天])\)?"
)
_DAY = r"(\d\d?)"
_YEAR = r"'?(\d{4}|\d\d)(?= |\z)"
_GAP = "[ /.-]"
_TIME_OF_DAY = r"\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"
_TIME = f"{_TIME_OF_DAY}(?: [AP]M)?"
_OFFSET = r"[+-]\d\d:\d\d"
_SHORT_YEAR_DATE = r"\A(\d\d?[/-](?:\d\d?|[a-z]{3})[/-])"
_OFFSET_AFTER_AM_PM = rf"(?<=M){_OFFSET}\z"

# (pattern, replacement) pairs, applied in order to lowercase text.
_REWRITES = (
    # Normalize decimal commas, then strip filler words and punctuation.
    (r"(?<=:\d\d:\d\d),(?=\d)", "."),
    (rf" - (?={_TIME_OF_DAY})", " "),
    (r" ?/ ?", "/"),
    (r"\A(\d+)\. ?(\d+)\. ?(\d+)\.?", "$1.$2.$3"),
    (rf"{_WEEKDAY}|\b(?:at|of|on|the)\b|,", " "),
    (r"(?<=\d)(?:st|nd|rd|th)\b", ""),
    (_LONG_MONTH, "$1"),
    # Normalize Chinese, Japanese and Korean dates and times.
    (r"(\d{4}) ?[年년] ?(\d\d?) ?[月월] ?(\d\d?) ?[日号일]", "$1-$2-$3 "),
    (r"(\d{4}) ?[年년] ?(\d\d?) ?[月월]", "$1-$2 "),
    (r"(\d\d?)[时点時](\d\d)分(\d\d)秒", "$1:$2:$3"),
    (r"(\d\d?)[时点時](\d\d)分?", "$1:$2"),
    (r"(\d\d?)[时点時]", "$1:00"),
    (rf"(?:上午|早上) ?({_TIME_OF_DAY})", " $1am"),
    (rf"(?:下午|晚上) ?({_TIME_OF_DAY})", " $1pm"),
    # Normalize time formats.
    (r"(?<=\d)t(\d\d)(\d\d)(\d\d)|(?<=\A\d{8}) (\d\d)(\d\d)(\d\d)", " $1$4:$2$5:$3$6"),
    (r"(?<=\d)t(\d\d)(\d\d)|\b(\d\d?)h(\d\d)\b", " $1$3:$2$4"),
    (r"(?<=\d)t(\d\d)(?![\d:])", " $1:00"),
    (r"(?<=\d)t(?=\d)", " "),
    (r"\bnoon\b", "12:00"),
    (r"\bmidnight\b", "0:00"),
    (r"(?<![\d:.])(\d\d?)(?= ?[ap]\.?m\b)", "$1:00"),
    (r"(?<=\d) ?a\.?m\b\.?", " AM"),
    (r"(?<=\d) ?p\.?m\b\.?", " PM"),
    (r"\A +| +\z|(?<= ) +", ""),
    (rf"({_TIME}) ?(?:utc|gmt)? ?([+-]\d\d):?(\d\d)\b", "$1$2:$3"),
    (rf"({_TIME}) ?(?:utc|gmt)? ?([+-]\d\d)(?= |\z)", "$1$2:00"),
    (r"(?<=\d) ?(?:utc|gmt|z)\b|(?<=M) (?:utc|gmt)\b", ""),
    # Move the time to the end if it precedes the date or the year.
    (rf"(?<![^ ])((?>{_TIME}(?:{_OFFSET})?)) (.+)", "$2 $1"),
    # Handle common orderings of day, month name and year.
    (rf"\A(\d{{4}}){_GAP}{_MONTH}{_GAP}{_DAY}(?= |\z)", "$3-$2-$1"),
    (rf"\A{_DAY}{_GAP}*{_MONTH}{_GAP}?{_YEAR}", "$1-$2-$3"),
    (rf"\A{_MONTH}{_GAP}?{_DAY}{_GAP}{_YEAR}", "$2-$1-$3"),
    (rf"\A{_MONTH}{_GAP}?(\d{{4}})\z", "1-$1-$2"),
    # Handle numeric dates with other separators, and year-month values.
    (rf"\A{_DAY}{_GAP}{_DAY}{_GAP}{_YEAR}", "$1/$2/$3"),
    (r"\A(\d{4})(\d\d)(\d\d) ", "$1-$2-$3 "),
    (rf"\A(\d{{4}}) {_DAY} {_DAY}(?= |\z)", "$1-$2-$3"),
    (r"\A(\d\d?)[/-](\d{4})\z|\A(\d{4})/(\d\d?)\z", "$2$3-$1$4"),
    # Expand two-digit years using the POSIX pivot: 69 to 99 map to the 1900s.
    (rf"{_SHORT_YEAR_DATE}(69|[7-9]\d)(?= |\z)", r"$1\19$2"),
    (rf"{_SHORT_YEAR_DATE}(\d\d)(?= |\z)", r"$1\20$2"),
)


def respell(text: Column) -> Column:
    """Normalize free-form date text to a supported format where possible."""
    text = lower(translate(normalize_whitespace(text), _WIDE, _NARROW))
    for pattern, replacement in _REWRITES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _normalize_date_separators(text: Column) -> Column:
    """Normalize separators so dates like 31.12.2024 count towards day/month order inference."""
    prefix_pattern = r"\A\s*(\d\d?) ?[./ ] ?(\d\d?) ?[./ ] ?(?=\d++(?!:))"
    return regexp_replace(text, prefix_pattern, "$1/$2/")


def parse_free_form(
    df: DataFrame,
    text: Column,
    into: str,
    day_first: bool | None = None,
    by: Sequence[str] = (),
    rule_into: str | None = None,
) -> DataFrame:
    """Parse ``text`` like ``parse_dates``, falling back to free-form parsing for failed values.

    ``rule_into`` names an output column for the matched rule: compact, unix, serial, written or
    free_form.
    """
    temp_cols = [
        unique_column_name(df, prefix)
        for prefix in ("order", "strict", "rule", "respelled", "free")
    ]
    order_col, strict_col, strict_rule_col, normalized_col, fallback_col = temp_cols
    if day_first is None:
        df, day_first = with_day_order(
            df, _normalize_date_separators(text), order_col, by
        ), col(order_col)
    df = read_dates(df, text, strict_col, day_first, strict_rule_col)
    # Wrapping the long regex chain in ``transform`` keeps it out of whole-stage codegen, where the
    # generated code would grow too large for the JVM to compile.
    df = df.withColumn(
        normalized_col, transform(when(isnull(strict_col), array(text)), respell)[0]
    )
    # No supported format combines AM/PM with a UTC offset, so apply that offset separately.
    offset = regexp_substr(normalized_col, lit(_OFFSET_AFTER_AM_PM))
    offset_interval = coalesce(offset, lit("0:00")).try_cast("interval hour to minute")
    local_text = regexp_replace(normalized_col, _OFFSET_AFTER_AM_PM, "")
    # Skip bare numbers: "Monday the 5th" normalizes to "5", which is not a spreadsheet serial date.
    df = read_dates(
        df, when(~is_number(col(normalized_col)), local_text), fallback_col, day_first
    )
    output_cols = {into: coalesce(strict_col, col(fallback_col) - offset_interval)}
    if rule_into:
        output_cols[rule_into] = coalesce(
            strict_rule_col, when(isnotnull(fallback_col), "free_form")
        )
    return df.withColumns(output_cols).drop(*temp_cols)
