import random
from datetime import datetime, timedelta
from itertools import product

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.odd_tables import DATE_TEXTS
from tests.support import create_df, get_executed_plan, collect_rows
from txnlens.operators.dates import audit_date_conversion, convert_date
from txnlens.operators.free_dates import parse_free_form
from txnlens.queries.dates import (
    convert_mixed_dates,
    infer_day_first,
    parse_free_form_dates,
)


def run_date_conversion(spark, values, data_type="string", **options):
    df = convert_date(
        create_df(spark, f"n int, date {data_type}", enumerate(values)),
        "date",
        **options,
    )
    return [date for _, date in sorted(collect_rows(df))]


def parse_timestamps(*texts):
    return [text and datetime.fromisoformat(text) for text in texts]


def test_parses_mixed_month_first_and_iso_dates(spark):
    assert run_date_conversion(
        spark, ["12/1/2010 8:26", "1/13/2010 9:00", "2010-12-02T10:00:00"]
    ) == parse_timestamps("2010-12-01 08:26", "2010-01-13 09:00", "2010-12-02 10:00")


def test_infers_day_first_from_one_unambiguous_date(spark):
    assert run_date_conversion(
        spark, ["31/01/2026", "02/01/2026", "2026-01-03"]
    ) == parse_timestamps("2026-01-31", "2026-01-02", "2026-01-03")


def test_parses_compact_numeric_dates(spark):
    numbers = [2026, 202601, 20260131, 2026013112, 202601311230, 20260131123045]
    assert run_date_conversion(spark, numbers, "long") == parse_timestamps(
        "2026-01-01",
        "2026-01-01",
        "2026-01-31",
        "2026-01-31 12:00",
        "2026-01-31 12:30",
        "2026-01-31 12:30:45",
    )


def test_parses_excel_serial_dates_and_unix_time_in_four_units(spark):
    numbers = [
        44197.5,
        *(1704067200.0 * 1000**power for power in range(4)),
        float("nan"),
    ]
    expected = parse_timestamps("2021-01-01 12:00", *["2024-01-01"] * 4, None)
    assert run_date_conversion(spark, numbers, "double") == expected


def test_numeric_strings_parse_exactly_and_floor_to_microseconds(spark):
    cases = {
        "1.7040672e+18": "2024-01-01",
        "1704067200123456999": "2024-01-01 00:00:00.123456",
        "-100000000.0000001": "1966-10-31 14:13:19.999999",
        "1704013112": "1704-01-31 12:00",
        "1e-999999999": "1899-12-30",
        "1e999999999": None,
        "45000.9999999999999999999": "2023-03-15 23:59:59.999999",
        "45000.33333333333333333333333": "2023-03-15 07:59:59.999999",
        "45000.33333333333333333333334": "2023-03-15 08:00",
        "1704067200.9999999999999999999": "2024-01-01 00:00:00.999999",
        "-100000000.00000000000000000000001": "1966-10-31 14:13:19.999999",
        "2024.0000000000000000001": "1905-07-16",
        "+0.002024000000000000000000000E6": "2024-01-01",
        "-1e-30": None,
        "-0.0e999": "1899-12-30",
        "9" * 500: None,
    }
    assert run_date_conversion(spark, cases) == parse_timestamps(*cases.values())


def test_high_precision_numbers_match_fraction_arithmetic(spark):
    rng = random.Random(0)

    def generate_digits(max_length):
        return "".join(
            rng.choices(
                rng.choice(["0123456789", "09", "0"]), k=rng.randint(1, max_length)
            )
        )

    signs = ["", "", "+", "-"]
    exponents = ["", "", "e3", "E-7", "e+12"]
    texts = [
        f"{s}{generate_digits(21)}.{generate_digits(45)}{e}"
        for s, e in [*product(signs, exponents)] * 150
    ]
    # Add values on or very close to a microsecond boundary.
    for _ in range(3000):
        scale = rng.randint(8, 40)
        unscaled_value = rng.randrange(10**15) * 10**scale // 86_400_000_000
        texts.append(f"{unscaled_value + rng.randint(0, 1)}e-{scale}")
    assert run_date_conversion(spark, texts) == brute_force.convert_dates(texts)


@pytest.mark.parametrize("day_first", [False, True])
def test_edge_case_formats_match_strptime(spark, day_first):
    expected = brute_force.convert_dates(DATE_TEXTS, day_first)
    assert run_date_conversion(spark, DATE_TEXTS, day_first=day_first) == expected


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)), min_size=40)
)
def test_timestamps_round_trip_through_full_datetime_formats(spark, timestamps):
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y.%m.%dT%H:%M:%SZ",
        "%d/%m/%Y %H:%M:%S",
        "%d-%m-%Y %I:%M:%S %p",
        "%b %d, %Y %I:%M:%S %p",
        "%d-%b-%Y %H:%M:%S+00:00",
        "%Y%m%d%H%M%S",
    ]
    texts = [ts.strftime(fmt) for ts in timestamps for fmt in formats]
    expected = [ts.replace(microsecond=0) for ts in timestamps for _ in formats]
    assert run_date_conversion(spark, texts, day_first=True) == expected


def test_timestamp_column_is_unchanged(spark):
    df = create_df(spark, "date timestamp_ntz", [(datetime(1500, 1, 1),)])
    assert convert_date(df, "date") is df


def test_infers_day_first_independently_per_group(spark):
    rows = [(1, "31/01/2026"), (1, "02/01/2026"), (None, "02/01/2026")]
    df = convert_date(
        create_df(spark, "shop int, date string", rows), "date", by=["shop"]
    )
    assert {(1, datetime(2026, 1, 2)), (None, datetime(2026, 2, 1))} < set(
        collect_rows(df)
    )


def test_blanks_do_not_count_as_parse_failures(spark):
    df = create_df(
        spark, "n int, date string", enumerate(["2026-01-01", "not-a-date", "", None])
    )
    assert collect_rows(audit_date_conversion(df, "date", "n")) == [
        (2, 1, 1, 0.5, ["not-a-date"], 0)
    ]


def test_downstream_filter_does_not_duplicate_parsing(spark):
    df = convert_date(
        spark.range(9).selectExpr("string(id) AS date"), "date", day_first=False
    )
    assert (
        get_executed_plan(df.dropna()).count("regexp_replace")
        == get_executed_plan(df).count("regexp_replace")
        == 3
    )


FREE_FORM = {
    "Friday, 11 October 2024": "2024-10-11",
    "Tues, September 3rd, 2024 at 3pm": "2024-09-03 15:00",
    "the 1st of May 2024, noon": "2024-05-01 12:00",
    "Sept. 9 2024 9:05 a.m.": "2024-09-09 09:05",
    "Jan 5, 2024 3pm": "2024-01-05 15:00",
    "Mon Jan  1 10:20:30 2024": "2024-01-01 10:20:30",
    "Sat, 06 Jan 2024 01:00:00 +0800": "2024-01-05 17:00",
    "Sat, 06 Jan 2024 01:00:00 GMT": "2024-01-06 01:00",
    "10:30 PM on 2 March 2024": "2024-03-02 22:30",
    "5-Jan-24": "2024-01-05",
    "05JAN2024": "2024-01-05",
    "2024 Feb 29": "2024-02-29",
    "March 2024": "2024-03-01",
    "3/2024": "2024-03-01",
    "1/2/99 7:00": "1999-01-02 07:00",
    "31.12.68": "2068-12-31",
    "20240105T103000Z": "2024-01-05 10:30",
    "20240105 10:30:00,25+08": "2024-01-05 02:30:00.25",
    "2024. 1. 5. 10h30": "2024-01-05 10:30",
    "1 / 5 / 2024 - 1:00 PM +02:00": "2024-01-05 11:00",
    "2024年3月5日": "2024-03-05",
    "２０２４年３月５日（星期二）下午3点20分": "2024-03-05 15:20",
    "2024년 3월 5일": "2024-03-05",
    "2024年3月": "2024-03-01",
    "30 February 2024": None,
    "Monday the 5th": None,
    "market 5 2024": None,
    "10:30": None,
    "May": None,
}


def test_parses_free_form_dates(spark):
    df = create_df(spark, "text string", [(text,) for text in FREE_FORM])
    parsed_per_value = parse_free_form(df, col("text"), "date", by=["text"])
    actual = dict(collect_rows(parsed_per_value, "text", "date"))
    assert actual == dict(zip(FREE_FORM, parse_timestamps(*FREE_FORM.values())))


def test_infers_day_first_for_dot_separated_dates(spark):
    df = create_df(spark, "text string", [("31.12.2024",), ("05.03.2024",)])
    assert (datetime(2024, 3, 5),) in collect_rows(
        parse_free_form(df, col("text"), "date"), "date"
    )


@pytest.mark.filterwarnings("ignore:Parsing dates")
def test_free_form_parsing_matches_pandas(spark):
    date_formats = [
        "%B %d, %Y",
        "%d %b, %Y",
        "%b-%d-%Y",
        "%d/%b/%Y",
        "%Y %B %d",
        "%A %B %d %Y",
        "%a, %d %b %y",
        "%m-%d-%y",
        "%m.%d.%Y",
        "%b %d '%y",
        "%Y%m%d",
        "%d. %B %Y",
        "%Y. %m. %d.",
        "%d%b%y",
    ]
    time_formats = [
        "",
        " %I:%M%p",
        ", %I:%M:%S %p",
        " at %I%p",
        " %H:%M:%S,%f",
        " %H:%M:%S UTC",
        " %H:%M:%S +0530",
        " %I:%M %p -02:00",
        "T%H%M%S",
        "T%H",
        " %Hh%M",
        " - %H:%M",
    ]
    texts = [
        (datetime(2020, 1, 1) + timedelta(seconds=654321 * n)).strftime(
            date_format + time_format
        )
        for n, (date_format, time_format) in enumerate(
            product(date_formats, time_formats)
        )
    ]
    pandas_results = {
        text: pd.to_datetime(text, errors="coerce", utc=True) for text in texts
    }
    expected = {
        text: ts.tz_localize(None)
        for text, ts in pandas_results.items()
        if ts is not pd.NaT
    }
    actual = parse_free_form(
        create_df(spark, "text string", zip(expected)), col("text"), "date"
    )
    assert (
        len(expected) > 150 and dict(collect_rows(actual, "text", "date")) == expected
    )


def test_free_form_parsing_applies_only_when_strict_parsing_fails(spark, sample):
    strict_timestamps = dict(
        collect_rows(convert_mixed_dates(spark, sample), "row_id", "order_ts")
    )
    rows = parse_free_form_dates(spark, sample).collect()
    assert len(rows) == len(strict_timestamps) and any(
        row.date_rule == "free_form" for row in rows
    )
    day_first = dict(
        collect_rows(infer_day_first(spark, sample), "shop_id", "day_first")
    )
    for row in rows:
        short_year_formats = ["%m/%d/%y", "%d/%m/%y"][
            :: -1 if day_first[row.shop_id] else 1
        ]
        formats = ["%A, %d %B %Y", "%Y年%m月%d日", *short_year_formats]
        fallback_ts = brute_force.parse_with_formats(
            (row.order_time or "").strip(), formats
        )
        assert row.order_ts == (strict_timestamps[row.row_id] or fallback_ts)
