"""Tests for batch job outputs, validation and logging. SQL parity is covered separately."""

import json
from datetime import date, datetime

import pytest

from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows
from txnlens import cli
from txnlens.errors import (
    EmptyInputError,
    MappingError,
    NotReadyError,
    OutputError,
    QualityError,
)
from txnlens.jobs.cleaning import clean_and_export
from txnlens.jobs.history import CustomerLedger, LineHistory
from txnlens.jobs.report import (
    get_filtered_reports_table,
    publish_filtered_reports,
    publish_export_report,
)
from txnlens.operators.charts import CHARTS
from txnlens.operators.filters import LineFilter, create_filter_table
from txnlens.operators.mapping import suggest_mapping
from txnlens.operators.rfm import SCORES
from txnlens.plans import steps
from txnlens.plans.recipe import Recipe
from txnlens.plans.standard import retail_recipe
from txnlens.queries import market, retail, retail_sql, shops
from txnlens.sinks.tables import read_table
from txnlens.sources.catalog import SCHEMAS, load_ledger, table_export
from txnlens.sources.exports import Export, load_export

ORDERS_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1,a," Mug, ""large"" ",2,12/1/2010 8:26,1.5,7,Albrenia
1,a," Mug, ""large"" ",2,12/1/2010 8:26,1.5,7,Albrenia
2,b,Lamp,1,12/2/2010 9:00,20,8,Albrenia
C3,b,Lamp,-1,12/3/2010 9:00,20,8,Albrenia
4,b,Lamp,3,soon,20,9,Albrenia
"""


@pytest.fixture
def source(tmp_path):
    (tmp_path / "orders.csv").write_text(ORDERS_CSV)
    return tmp_path / "orders.csv"


@pytest.fixture
def export(spark, source):
    return load_export(spark, str(source))


def test_writes_cleaned_export_next_to_unmodified_source(spark, source, export, log):
    clean_and_export(export, retail_recipe(suggest_mapping(export.rows.columns)))
    cleaned_df = load_export(spark, str(source.with_name("orders_cleaned"))).rows
    assert sorted(collect_rows(cleaned_df, "Invoice", "Description")) == [
        (1, ' Mug, "large" '),
        (4, "Lamp"),
    ]
    assert source.read_text() == ORDERS_CSV
    assert (
        "5 -> 4 rows" in log.text
        and "4 -> 2 rows" in log.text
        and "['soon']" in log.text
    )


def test_export_fails_before_cleaning_if_output_exists(export, log):
    clean_and_export(export, Recipe())
    with pytest.raises(OutputError, match="orders_cleaned already exists"):
        clean_and_export(export, Recipe(steps.DropDuplicates()))
    assert "DropDuplicates" not in log.text


def test_only_retail_jobs_reject_empty_input(spark, tmp_path):
    empty_data_dir = odd_tables.write(tmp_path, dict.fromkeys(SCHEMAS, []))
    assert market.market_clean_export(spark, empty_data_dir).isEmpty()
    assert shops.shop_clean_standardize(spark, empty_data_dir).isEmpty()
    assert shops.shop_workbook_export(spark, empty_data_dir).isEmpty()
    with pytest.raises(EmptyInputError):
        retail.retail_clean_export(spark, empty_data_dir)


def test_failed_quality_check_prevents_export(source, export):
    with pytest.raises(QualityError):
        clean_and_export(export, Recipe(steps.ExpectNoDuplicates()))
    assert not source.with_name("orders_cleaned").exists()


def test_rerun_overwrites_only_report_for_same_source(spark, source, export, tmp_path):
    output_dir = tmp_path / "out"
    assert cli.main(["report", str(source), str(output_dir)]) == 0
    assert {path.name for path in output_dir.glob("orders_report/*/chart=*")} == {
        f"chart={chart}" for chart in CHARTS
    }
    publish_export_report(Export("other", export.rows), str(output_dir))
    publish_export_report(
        Export("orders", export.rows.filter("Invoice = '4'")), str(output_dir)
    )
    for name, expected_customers in (("orders", {("9",)}), ("other", {("7",), ("9",)})):
        points_df = read_table(spark, f"{output_dir}/{name}_report").filter(
            "chart = 'rfm_scatter'"
        )
        assert set(collect_rows(points_df, "item")) == expected_customers


def test_report_rejects_invalid_input_before_writing(export, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(EmptyInputError):
        publish_export_report(Export("none", export.rows.limit(0)), str(output_dir))
    with pytest.raises(MappingError, match="CustomerID"):
        publish_export_report(
            Export("anonymous", export.rows.drop("Customer ID")), str(output_dir)
        )
    with pytest.raises(NotReadyError, match="convert_date"):
        publish_export_report(export, str(output_dir), Recipe(steps.DropDuplicates()))
    assert not output_dir.exists()


def test_updated_filter_overwrites_only_its_own_partition(spark, odd, tmp_path, log):
    def publish_and_get_months(filters):
        filters_df = create_filter_table(spark, filters)
        points_df = publish_filtered_reports(
            load_ledger(spark, odd), filters_df, str(tmp_path)
        )
        return set(
            collect_rows(
                points_df.filter("chart = 'monthly_trend'"), "filter_id", "item"
            )
        )

    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert publish_and_get_months(dict.fromkeys((1, 2, 3), LineFilter(march))) == {
        (n, "2024-03") for n in (1, 2, 3)
    }
    updated_filters = {
        2: LineFilter(february, february),
        3: LineFilter(march, february),
    }
    assert publish_and_get_months(updated_filters) == {(1, "2024-03"), (2, "2024-02")}
    assert set(
        collect_rows(
            get_filtered_reports_table(spark, str(tmp_path)).read(), "filter_id"
        )
    ) == {(1,), (2,)}
    assert "filter 3 is refused" in log.text
    assert len(list(tmp_path.glob("*/rows/filter_id=1/chart=*"))) == len(CHARTS)


def test_export_merge_is_idempotent(spark, odd, tmp_path):
    for table in ("ledger_lines", "invoice_lines", "invoice_lines"):
        LineHistory(spark, f"{tmp_path}/lines").merge(table_export(spark, odd, table))
        CustomerLedger(spark, f"{tmp_path}/totals").merge(
            table_export(spark, odd, table)
        )
    lines_df = LineHistory(spark, f"{tmp_path}/lines").lines()
    assert_matches_sql(lines_df, retail_sql.RETAIL_HISTORY_MERGE, odd)
    customers_df = (
        CustomerLedger(spark, f"{tmp_path}/totals").rescore().drop(*SCORES, "label")
    )
    assert_matches_sql(customers_df, retail_sql.RFM_INCREMENTAL_REFRESH, odd)


def test_merge_casts_new_export_to_history_schema(spark, tmp_path):
    day = datetime(2024, 1, 1)
    old_schema = (
        "invoice string, customer long, date string, total double, country string"
    )
    new_schema = (
        "invoice_no int, customer_id double, invoice_date date, total int, code string"
    )
    history = LineHistory(spark, str(tmp_path))
    history.merge(
        Export(
            "old",
            create_df(spark, old_schema, [(n, 1, "2024", 1.5, "x") for n in "112"]),
        )
    )
    history.merge(
        Export("new", create_df(spark, new_schema, [(1, 2.0, day.date(), 9, "a")]))
    )
    with pytest.raises(Exception, match="customer_id should hold bigint but has: 2.5"):
        history.merge(
            Export("bad", create_df(spark, new_schema, [(1, 2.5, day.date(), 9, "a")]))
        )
    expected = [
        (2, "1", day, None, None, None, "a", None, 9.0, "new"),
        (1, "2", day, None, None, None, None, "x", 1.5, "old"),
    ]
    assert_same_rows(collect_rows(history.lines()), expected)


def test_cli_accepts_recipe_and_column_mapping(spark, source, tmp_path):
    recipe = [
        {
            "tool": "drop_by_text",
            "column_names": ["Invoice"],
            "op": "in_list",
            "argument": "1, C3",
        },
        {"tool": "convert_date", "column_names": ["InvoiceDate"]},
    ]
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    options = [
        "--recipe",
        f"{tmp_path}/recipe.json",
        "--map",
        "CustomerID=Country",
        "--map",
        "Country=",
    ]
    assert cli.main(["segment", str(source), str(tmp_path), *options]) == 0
    customers_df = read_table(spark, f"{tmp_path}/orders_customers")
    assert collect_rows(customers_df, "customer_id", "frequency", "monetary") == [
        ("Albrenia", 2, 80.0)
    ]


@pytest.mark.parametrize("with_recipe", [False, True])
def test_cli_accepts_aliases_free_form_dates_and_filter(
    spark, source, tmp_path, log, with_recipe
):
    extra_rows = (
        '5,c,Rug,1,"January 5, 2011",9,9,Albrenia\n6,c,Rug,1,12.24.2010,9,9,Elsewhere\n'
    )
    source.write_text(
        ORDERS_CSV.replace("/2010", "/10").replace("Customer ID", "Payer") + extra_rows
    )
    (tmp_path / "aliases.json").write_text('{"CustomerID": ["payer"]}')
    recipe = [
        {"tool": "drop_duplicates"},
        {
            "tool": "drop_by_text",
            "column_names": ["Invoice"],
            "op": "in_list",
            "argument": "2, C3",
        },
        {
            "tool": "convert_date",
            "column_names": ["InvoiceDate"],
            "argument": "free_form",
        },
    ]
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    options = (
        ["--recipe", f"{tmp_path}/recipe.json"]
        if with_recipe
        else ["--free-form-dates"]
    )
    options += ["--aliases", f"{tmp_path}/aliases.json", "--from-month", "2010-12"]
    assert (
        cli.main(
            ["report", str(source), str(tmp_path), *options, "--country", "Albrenia"]
        )
        == 0
    )
    points_df = get_filtered_reports_table(
        spark, f"{tmp_path}/orders_cleaned_reports"
    ).read()
    trend = collect_rows(points_df.filter("chart = 'monthly_trend'"), "item", "figure")
    assert sorted(trend) == [("2010-12", 3.0), ("2011-01", 9.0)]
    assert "filter 1 selects 2 of 4 rows" in log.text


def test_free_form_date_parsing_includes_more_orders_in_shop_reports(spark, sample):
    def count_orders_by_shop(query):
        heatmap_df = query(spark, sample).filter("chart = 'month_heatmap'")
        return dict(collect_rows(heatmap_df.groupBy("shop_id").sum("figure")))

    strict = count_orders_by_shop(shops.shop_full_report)
    free_form = count_orders_by_shop(shops.shop_free_form_report)
    assert free_form != strict and all(
        free_form[shop] >= count for shop, count in strict.items()
    )


def test_cli_runs_named_queries_and_reports_errors(spark, sample, tmp_path, log):
    assert (
        cli.main(
            ["query", "weekday_hour_orders", sample, "--output", f"{tmp_path}/grid"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/grid").count() == 168
    assert cli.main(["clean", f"{tmp_path}/gone.csv", str(tmp_path)]) == 1
    assert "there is no file or folder" in log.text
