"""Tests for deduplication in a shuffle that also clusters rows by invoice or shop."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if, month, spark_partition_id

from tests.event_log import recorded
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows
from txnlens.jobs.history import CustomerLedger
from txnlens.operators.cleaning import drop_duplicates
from txnlens.operators.scale import TASK_SIZE_SETTING, repartition_and_split_hot_keys
from txnlens.plans import steps
from txnlens.plans.recipe import Recipe
from txnlens.plans.standard import SHOP_RECIPE, retail_recipe
from txnlens.queries import retail, retail_sql
from txnlens.session import temporary_settings
from txnlens.sources.catalog import INVOICE_MAPPING, SCHEMAS, load_table, table_export
from txnlens.sources.exports import Export

SCHEMA = "row_id int, `invoice.no` string, _copy string, price float"
# Synthetic edge-case rows.
EDGE_CASE_ROWS = [
    (4, "1", "mug", 1.5),
    (2, "1", "mug", 1.5),
    (2, "1", "mug", 1.5),
    (None, "1", "mug", 1.5),
    (5, "1", "mug ", 1.5),
    (6, "1", "", 1.5),
    (7, "1", None, 1.5),
    (7, "1", None, 1.5),
    (8, None, "1", 1.5),
    (8, None, "1", 1.5),
    (9, "", "1", 1.5),
    (10, "2", "gift", -0.0),
    (10, "2", "gift", 0.0),
    (11, "3", "gift", -0.0),
    (12, "4", "lamp", float("nan")),
    (12, "4", "lamp", float("nan")),
    (13, "4", "lamp", None),
    (None, None, None, None),
    (None, None, None, None),
]


@pytest.fixture
def small_tasks(spark):
    with temporary_settings(spark, {TASK_SIZE_SETTING: "1m"}):
        yield


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("position", [None, "row_id"])
@pytest.mark.parametrize("key", ["invoice.no", "row_id", "price", "absent"])
def test_clustering_does_not_change_deduplicated_rows(spark, rows, position, key):
    df = create_df(spark, SCHEMA, rows).repartition(3)
    unclustered = drop_duplicates(df, position)
    clustered = drop_duplicates(df, position, [key])
    assert clustered.dtypes == unclustered.dtypes
    assert sorted(map(repr, collect_rows(clustered))) == sorted(
        map(repr, collect_rows(unclustered))
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_invoice_key_is_split_across_partitions(
    spark, small_tasks, uncoalesced, hot
):
    df = spark.range(100_000).selectExpr(
        f"if(id % 5 = 0, {hot}, id div 10) AS invoice", "id"
    )
    deduplicated = drop_duplicates(df.union(df), cluster_by=["invoice"])
    count_exprs = (count("*").alias("all"), count_if(col("id") % 5 == 0).alias("hot"))
    partition_counts = collect_rows(
        deduplicated.groupBy(spark_partition_id()).agg(*count_exprs), "all", "hot"
    )
    assert (
        sum(n for n, _ in partition_counts) == 100_000
        and max(n for _, n in partition_counts) <= 4000
    )


def test_hot_row_is_deduplicated_before_shuffle(spark, small_tasks, tmp_path):
    df = spark.range(100_000).selectExpr(
        "if(id < 100, id, 0) AS invoice", "'mug' AS product"
    )
    with recorded(spark, tmp_path) as metrics:
        assert len(drop_duplicates(df, cluster_by=["invoice"]).collect()) == 100
    assert metrics.shuffled_rows < 1000


def test_partition_count_scales_with_row_count(spark, small_tasks):
    row_count = 100_000 * spark.sparkContext.defaultParallelism
    tables = (
        spark.range(n).selectExpr("id div 5 AS invoice", "id")
        for n in (row_count, 4 * row_count)
    )
    shuffled = (repartition_and_split_hot_keys(df, ["invoice"])[0] for df in tables)
    base_partitions, scaled_partitions = (df.rdd.getNumPartitions() for df in shuffled)
    assert scaled_partitions >= 3 * base_partitions


def test_invoice_totals_shuffle_lines_once(spark, sample, uncoalesced, tmp_path):
    export = table_export(spark, sample, "ledger_lines")
    with recorded(spark, tmp_path) as metrics:
        CustomerLedger(spark, f"{tmp_path}/totals").merge(export)
    invoices = export.rows.select("invoice").distinct()
    assert metrics.shuffled_rows <= export.rows.count() + invoices.count()


def test_invoice_totals_keep_lines_differing_only_in_description(spark, tmp_path):
    schema = (
        "invoice string, customer long, date string, total double, description string"
    )
    descriptions = ("mug", "mug", "mug ", "", None, None)
    rows = [("1", 7, "2024-01-01", 1.5, description) for description in descriptions]
    rows += [("1", 8, None, None, None), ("2", None, "2024-01-03", 9.0, "")]
    rows += [(None, 7, "2025-01-01", 9.0, "mug")]
    ledger = CustomerLedger(spark, str(tmp_path))
    ledger.merge(Export("lines", create_df(spark, schema, rows)))
    rfm_rows = collect_rows(
        ledger.rescore(), "customer_id", "recency", "frequency", "monetary"
    )
    assert sorted(rfm_rows) == [(7, 3, 1, 6.0), (8, None, 1, 0.0)]


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_segment_moves_shuffle_lines_once(
    spark, sample, uncoalesced, tmp_path, request, joins
):
    request.getfixturevalue(joins)
    row_count = sum(
        load_table(spark, sample, name).count() for name in (retail.OLDER, retail.NEWER)
    )
    with recorded(spark, tmp_path) as metrics:
        transitions = retail.rfm_segment_moves(spark, sample)
        assert_matches_sql(transitions, retail_sql.RFM_SEGMENT_MOVES, sample)
    assert metrics.shuffled_rows <= 1.3 * row_count


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_dropping_cancelled_sales_first_does_not_change_result(spark, request, joins):
    request.getfixturevalue(joins)
    # Synthetic edge-case invoice lines.
    rows = [
        ("1", "a", "Mug", 2, "13/1/2024", 1.5, 7, None),
        ("C2", "a", "Mug", -2, "14/1/2024", 1.5, 7, None),
        ("3", None, "Lamp", 1, "2/1/2024", 9.0, 7, None),
        ("C4", None, "Lamp", -1, "2/1/2024", 9.0, 7, None),
        ("5", "b", "", 1, "", 4.0, 8, ""),
        ("C6", "b", "", -1, None, 4.0, 8, ""),
        (None, "b", "", 1, "2/1/2024", 4.0, 8, ""),
        ("7", "b", "", 1, "2/1/2024", 4.0, None, ""),
    ]
    raw_df = create_df(spark, SCHEMAS["invoice_lines"], rows * 2)
    recipe = retail_recipe(INVOICE_MAPPING)
    cleaned_rows = collect_rows(recipe.apply(raw_df))
    run = recipe.run(raw_df)
    assert_same_rows(cleaned_rows, collect_rows(run.rows))
    assert sorted(row[0] for row in cleaned_rows) == ["3", "5"]
    assert [outcome.rows_after for outcome in run.log.steps] == [8, 5, 2, 2, 2, 2]


def test_position_filter_applies_after_deduplication(spark):
    df = create_df(spark, "row_id int, invoice string", [(1, "a"), (2, "a"), (3, "b")])
    dedup_recipe = Recipe(steps.DropDuplicates("row_id", cluster_by=["invoice"]))
    assert collect_rows(
        dedup_recipe.then(steps.DropByRange("row_id", "<", 2)).apply(df)
    ) == [(3, "b")]


def test_cleaning_splits_only_large_shops_across_partitions(spark, uncoalesced):
    shops = [n % 20 for n in range(400)] + [99] * 400
    common_values = ("m", "2024-01-01", "Mug", "1", "2", "2", None, "paid", None)
    rows = [(n, shop, str(n), *common_values) for n, shop in enumerate(shops)]
    lines = SHOP_RECIPE.apply(create_df(spark, SCHEMAS["shop_orders"], rows))
    shop_partitions = collect_rows(lines.select("shop_id", spark_partition_id()))
    partitions_per_shop = Counter(shop for shop, _ in set(shop_partitions))
    assert (
        len(shop_partitions) == 800
        and partitions_per_shop.pop(99) > 1
        and set(partitions_per_shop.values()) == {1}
    )


def test_shop_duplicates_count_once_in_output_and_day_first_inference(spark):
    # Synthetic edge-case orders.
    orders = [
        (1, "a", "m", "13/01/2024"),
        (1, " a", "m", "13/01/2024"),
        (1, "a", "m\t", "13/01/2024"),
        (1, "b", None, "01/13/2024"),
        (1, "", "m", "02/01/2024"),
        (2, "a", "m", "13/01/2024"),
        (2, "", "m", "02/01/2024"),
        (2, None, None, None),
        (None, "a", "m", "02/01/2024"),
        (None, "a", "m", "02/01/2024"),
    ]
    rows = [
        (n, *order, None, "1", "2", "$2", "", None, None)
        for n, order in enumerate(orders)
    ]
    lines = SHOP_RECIPE.apply(
        create_df(spark, SCHEMAS["shop_orders"], rows[::-1] + rows[:1])
    )
    months = collect_rows(lines.select("row_id", month("order_time")))
    assert sorted(months) == [(0, 1), (4, 2), (5, 1), (6, 1), (8, 2)]
