"""Tests for cleaning steps and recipes using handwritten test data."""

from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df, get_executed_plan, collect_rows
from txnlens.errors import QualityError
from txnlens.operators import cleaning
from txnlens.operators.cancellations import CancellationRule
from txnlens.operators.mapping import suggest_mapping
from txnlens.operators.quality import run_quality_checks
from txnlens.plans import steps
from txnlens.plans.recipe import Recipe
from txnlens.plans.standard import MARKET_RECIPE, SHOP_RECIPE, retail_recipe
from txnlens.sources.catalog import load_table


def apply_step_to_values(spark, step, values, data_type="string"):
    df = create_df(spark, f"n int, `my.cell` {data_type}", enumerate(values))
    return [row[-1] for row in sorted(collect_rows(Recipe(step).apply(df)))]


def test_coerce_numeric_strips_non_numeric_characters(spark):
    cases = {
        "￥1,234.50": 1234.5,
        "$-3.00": -3,
        "3 pcs": 3,
        "(12.50)": 12.5,
        "12,50": 1250,
        "1e3": 13,
        "": None,
        "-": None,
        "10-15": None,
        "1.2.3": None,
        "1２": None,
        "9" * 400: None,
        None: None,
    }
    assert apply_step_to_values(spark, steps.CoerceNumeric(["my.cell"]), cases) == list(
        cases.values()
    )


def test_normalize_text_handles_unicode(spark):
    values = ["\u3000 a\t\xa0b\r\n", " ", "straße", "ｉ", None]
    step = steps.NormalizeText(case="upper")
    assert apply_step_to_values(spark, step, values) == [
        "A B",
        "",
        "STRASSE",
        "Ｉ",
        None,
    ]


@pytest.mark.parametrize(
    ("op", "kept"),
    [
        ("<", " 2 |3e0"),
        ("<=", "3e0"),
        (">", "1| 2 "),
        (">=", "1"),
        ("==", "1|3e0"),
        ("!=", " 2 "),
    ],
)
def test_drop_by_range_keeps_non_numeric_values(spark, op, kept):
    non_numeric = ["5d", "1,200", "NaN", None]
    step = steps.DropByRange("my.cell", op, 2)
    assert apply_step_to_values(spark, step, ["1", " 2 ", "3e0", *non_numeric]) == [
        *kept.split("|"),
        *non_numeric,
    ]


def test_drop_by_text_matches_literally(spark):
    step = steps.DropByText("my.cell", "contains", "a.%_")
    assert apply_step_to_values(spark, step, ["xa.%_", "abcd", "A.%_", None]) == [
        "abcd",
        "A.%_",
        None,
    ]


def test_drop_by_text_matches_double_id_without_scientific_notation(spark):
    step = steps.DropByText("my.cell", "equals", "12345678.0")
    assert apply_step_to_values(spark, step, [12345678.0, 1.5, 1e300], "double") == [
        1.5,
        1e300,
    ]


def test_drop_missing_drops_nan_and_keeps_empty_strings(spark):
    step = steps.DropMissing(["my.cell"])
    assert apply_step_to_values(spark, step, [float("nan"), None, 0.0], "double") == [
        0.0
    ]
    assert apply_step_to_values(spark, step, ["", None]) == [""]


def test_division_returns_null_on_invalid_divisor_or_overflow(spark):
    step = steps.DeriveColumn("ratio", "n", "/", "my.cell")
    assert apply_step_to_values(spark, step, ["0", "0", "x", "2", "1e-320"]) == [
        None,
        None,
        None,
        1.5,
        None,
    ]


def test_cancellation_drops_all_matching_sales_and_null_keys_never_match(spark):
    rows = [
        ("C1", 1, "a", 2.0, -3),
        ("1", 1, "a", 2.0, 3),
        ("2", 1, "a", 2.0, 3),
        ("3", 1, "a", 2.0, 4),
        ("c4", 1, "a", 2.0, -4),
        ("C5", None, "a", 2.0, -3),
        ("5", None, "a", 2.0, 3),
        ("C6", 1, "a", 2.0, -(2**63)),
    ]
    schema = "invoice_no string, customer_id int, stock_code string, unit_price double, quantity long"
    result_df = Recipe(steps.DropCancellationPairs()).apply(
        create_df(spark, schema, rows)
    )
    assert sorted(collect_rows(result_df, "invoice_no")) == [("3",), ("5",), ("c4",)]


@pytest.mark.parametrize(
    ("step", "reason"),
    [
        (steps.DropMissing(["absent"]), "no column is left"),
        (steps.DropByText("N", "equals", "1"), "no column named 'N'"),
        (steps.DropByText("n", "endswith", "1"), "unknown condition"),
        (steps.DropByRange("n", "=", 1), "unknown comparison"),
        (steps.DropByRange("n", "<", "ten"), "isn't a number"),
        (steps.DeriveColumn("N", "n", "+", "n"), "only in letter case"),
        (
            steps.DropCancellationPairs(CancellationRule(prefix=" ")),
            "the prefix is blank",
        ),
        (steps.DropCancellationPairs(), "no column named 'invoice_no'"),
    ],
)
def test_invalid_step_is_logged_and_skipped(spark, log, step, reason):
    assert apply_step_to_values(spark, step, ["a", "b"]) == ["a", "b"]
    assert reason in log.text


def test_filter_on_derived_column_does_not_duplicate_coercion_in_plan(spark):
    recipe = Recipe(
        steps.CoerceNumeric(["qty"]),
        steps.DeriveColumn("square", "qty", "*", "qty"),
        steps.DropByRange("square", ">", 9),
    )
    df = spark.range(9).selectExpr("string(id) AS qty")
    assert get_executed_plan(recipe.apply(df)).count("regexp_replace") == 2


def test_undo_drops_last_step():
    first = steps.DropDuplicates()
    second = steps.DropMissing(("a",))
    assert Recipe(first).then(second).undo() == Recipe(first)
    assert Recipe().undo() == Recipe(first, second).reset() == Recipe()
    assert Recipe(first).can_undo and not Recipe().can_undo


def test_run_logs_row_counts_for_each_step(spark, log):
    rows = [
        ("2024", 1),
        ("2024", 1),
        ("2024-1", 1),
        ("soon", 1),
        (" ", 1),
        ("never", 0),
    ]
    recipe = Recipe(
        steps.DropDuplicates(),
        steps.DropByRange("qty", "<=", 0),
        steps.ConvertDate("date"),
        steps.DropDuplicates(),
        steps.DropMissing(["date", "coupon"]),
    )
    run = recipe.run(create_df(spark, "date string, qty int", rows))
    assert [outcome.rows_after for outcome in run.log.steps] == [5, 4, 4, 2, 1]
    assert (run.log.raw_rows, run.log.clean_rows, run.rows.count()) == (6, 1, 1)
    assert "2 of 3 dates read (66.7%), failing values include ['soon']" in log.text
    assert "ignores the absent column 'coupon'" in log.text


@pytest.mark.parametrize(("telling_qty", "month"), [(1, 1), (0, 2)])
def test_day_month_order_is_inferred_after_filtering(spark, telling_qty, month):
    df = create_df(
        spark, "date string, qty int", [("31/01/2026", telling_qty), ("02/01/2026", 2)]
    )
    recipe = Recipe(steps.DropByRange("qty", "<=", 0), steps.ConvertDate("date"))
    for cleaned_df in (recipe.apply(df), recipe.run(df).rows):
        assert cleaned_df.filter("qty = 2").first().date.month == month


def test_unparseable_dates_are_sampled_when_all_are_distinct(spark):
    invalid_df = spark.range(5000).selectExpr("'x' || id AS date")
    date_stats = Recipe(steps.ConvertDate("date")).count(invalid_df).log.steps[0].dates
    assert date_stats.failed == 5000 and len(set(date_stats.samples)) == 5


@pytest.mark.parametrize(
    "first_step", [steps.DropDuplicates(), steps.DropMissing(["id"])]
)
def test_task_retries_do_not_inflate_counts_or_duplicate_rows(spark, first_step):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("made-up loss of a task")

    flaky_df = spark.range(0, 90_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id long"
    )
    run = Recipe(first_step, steps.DropByRange("id", "<", 100)).run(flaky_df)
    assert (run.log.raw_rows, run.log.clean_rows, run.rows.count()) == (
        90_000,
        89_900,
        89_900,
    )


def test_empty_input_logs_zero_rows_and_full_success_rate(spark):
    recipe = Recipe(steps.DropDuplicates(), steps.ConvertDate("d"))
    run_log = recipe.run(create_df(spark, "d string", [])).log
    assert (run_log.raw_rows, run_log.steps[1].dates.success_rate) == (0, 1)


@pytest.mark.parametrize("table", ["invoice_lines", "market_orders", "shop_orders"])
def test_run_and_apply_return_same_rows(spark, odd, table):
    raw_df = load_table(spark, odd, table)
    recipes = {"market_orders": MARKET_RECIPE, "shop_orders": SHOP_RECIPE}
    recipe = recipes.get(table) or retail_recipe(suggest_mapping(raw_df.columns))
    run = recipe.run(raw_df)
    assert_same_rows(collect_rows(run.rows), collect_rows(recipe.apply(raw_df)))
    assert (run.log.raw_rows, run.log.clean_rows) == (raw_df.count(), run.rows.count())


@pytest.mark.parametrize(
    ("check", "fix"),
    [
        (steps.ExpectNoDuplicates(), steps.DropDuplicates()),
        (steps.ExpectPositive("price"), steps.DropByRange("price", "<=", 0)),
        (steps.ExpectTimestamp("date"), steps.ConvertDate("date")),
        (
            steps.ExpectColumn("total"),
            steps.DeriveColumn("total", "price", "*", "price"),
        ),
    ],
)
def test_quality_error_suggests_corrective_step(spark, check, fix):
    df = create_df(
        spark,
        "date string, price double",
        [("2024", 1.0), ("2024", 1.0), ("2024", 0.0)],
    )
    with pytest.raises(QualityError, match=fix.tool):
        Recipe(check).run(df)
    with pytest.raises(QualityError, match=fix.tool):
        Recipe(check, fix).apply(df)
    assert_same_rows(
        collect_rows(Recipe(fix, check).run(df).rows),
        collect_rows(Recipe(fix).apply(df)),
    )


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_input_columns_do_not_collide_with_temporary_columns(spark, request, joins):
    request.getfixturevalue(joins)
    names = """copies _copies _number _digits _rest _day_first _export _group _supplied _cancelled
               _customer _quantity _bucket _salt _word _mask _strict _free _times _start""".split()
    rows = [("1", 1, "a", 2.0, 3, "13/1/2024")] * 2 + [("C2", 2, "a", 2.0, -3, "2024")]
    schema = """invoice_no string, customer_id int, stock_code string, unit_price double,
                quantity int, date string"""
    df = create_df(spark, schema, rows).withColumns({name: lit(name) for name in names})
    for options in ({"by": ["copies"]}, {"free_form": True}):
        recipe = Recipe(
            steps.DropDuplicates(),
            steps.ExpectNoDuplicates(),
            steps.DropCancellationPairs(),
            steps.ConvertDate("date", **options),
        )
        for cleaned_df in (recipe.apply(df), recipe.run(df).rows):
            assert collect_rows(cleaned_df, "date", *names) == [
                (datetime(2024, 1, 13), *names)
            ]
    assert collect_rows(recipe.undo().removed_rows(df), *names) == [tuple(names)] * 2
    assert run_quality_checks(df, "unit_price", "date", "total").first()[:2] == (3, 1)


def test_quality_check_counts_include_duplicates(spark):
    df = create_df(spark, "price double", [(10.0,), (0.0,), (0.0,), (-3.0,), (None,)])
    assert collect_rows(run_quality_checks(df, "price", "date", "total")) == [
        (5, 1, 3, False, False, False)
    ]


def test_preview_returns_first_ten_rows_as_strings(spark):
    assert collect_rows(cleaning.preview(spark.range(50), "id")) == [
        (str(n),) for n in range(10)
    ]


def test_value_candidates_include_values_first_seen_in_last_row(spark):
    df = spark.range(50_000).selectExpr(
        "id", "string(-id) AS a", "if(id = 49999, 'late', '') AS b"
    )
    assert sorted(collect_rows(cleaning.get_value_candidates(df, "id", limit=2))) == [
        ("a", 1, "0"),
        ("a", 2, "-1"),
        ("b", 1, ""),
        ("b", 2, "late"),
    ]
