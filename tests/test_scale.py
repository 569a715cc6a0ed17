"""Tests for query plans that matter at scale: skew handling, filter pushdown and column pruning."""

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)
from txnlens.operators import scale
from txnlens.queries import (
    cleaning,
    cleaning_sql,
    customers,
    customers_sql,
    retail,
    retail_sql,
    sales,
    shops,
    shops_sql,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows are duplicates with key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN int(id) END AS key"
    return spark.range(0, 16000, numPartitions=16).selectExpr("'x' AS first", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 16000, 3).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sparse", [False, True])
def test_large_lookup_join_matches_plain_join(
    no_broadcasts, skewed, lookup, how, sparse
):
    joined_df = scale.join_lookup(skewed, lookup, ["key"], how, sparse=sparse)
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(skewed.join(lookup, "key", how), *joined_df.columns),
    )
    assert joined_df.columns[
        :2
    ] == skewed.columns and "SortMergeJoin" in get_executed_plan(joined_df)


def test_hot_key_is_split_across_partitions(no_broadcasts, uncoalesced, skewed, lookup):
    joined_df = scale.join_lookup(skewed, lookup, ["key"])
    hot_key_counts = collect_rows(
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("value") == 0))
    )
    assert (
        sum(n for _, n in hot_key_counts) == 8000
        and max(n for _, n in hot_key_counts) <= 4000
    )


def test_small_lookup_join_avoids_shuffle(skewed, lookup):
    assert "hashpartitioning" not in get_executed_plan(
        scale.join_lookup(skewed, lookup, ["key"])
    )


def test_running_totals_span_partitions(spark, uncoalesced):
    totals_df = scale.running_total(
        spark.range(2000).repartition(5), "id", col("id"), "total"
    )
    assert sorted(collect_rows(totals_df)) == [
        (n, n * (n + 1) // 2) for n in range(2000)
    ]


def test_running_totals_reset_per_group_regardless_of_size(spark, uncoalesced):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, NULL, id div 10) AS shop")
    totals_df = scale.running_total(df, "id", lit(1), "total", ["shop"])
    expected = [(n, 1 + (n if n < 2000 else n % 10)) for n in range(3000)]
    assert sorted(collect_rows(totals_df, "id", "total")) == expected


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    repeated_df = scale.repeat_rows(
        spark.range(2).selectExpr("id", "id * 1000001 AS n"), "n"
    )
    counts = collect_rows(
        repeated_df.groupBy("id", spark_partition_id()).count(), "id", "count"
    )
    assert (
        len(counts) > 1
        and sum(n for _, n in counts) == 1000001
        and {i for i, _ in counts} == {1}
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.drop_cancellation_pairs, cleaning_sql.DROP_CANCELLATION_PAIRS),
        (customers.segment_monthly_sales, customers_sql.SEGMENT_MONTHLY_SALES),
        (retail.retail_clean_export, retail_sql.RETAIL_CLEAN_EXPORT),
        (retail.clean_filtered_charts, retail_sql.CLEAN_FILTERED_CHARTS),
        (retail.retail_history_merge, retail_sql.RETAIL_HISTORY_MERGE),
        (shops.shop_customer_segments, shops_sql.SHOP_CUSTOMER_SEGMENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_without_broadcast_joins(
    spark, odd, no_broadcasts, query, sql
):
    assert_matches_sql(query(spark, odd), sql, odd)


def get_scan_metadata(df, key):
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.metadata().apply(key)


def test_filters_are_pushed_down_to_scan(spark, sample):
    pushed_filters = get_scan_metadata(
        sales.active_rows(spark, sample), "PushedFilters"
    )
    assert (
        "EqualTo(country,Albrenia)" in pushed_filters
        and "LessThanOrEqual(invoice_date" in pushed_filters
    )


def test_unused_columns_are_pruned(spark, sample):
    read_schema = get_scan_metadata(sales.monthly_sales(spark, sample), "ReadSchema")
    assert (
        read_schema == "struct<quantity:bigint,invoice_date:timestamp_ntz,price:double>"
    )


@pytest.mark.parametrize(
    "query",
    [
        shops.shop_top_products,
        customers.segment_top_products,
        cleaning.value_candidates,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, query):
    plan_lines = get_executed_plan(query(spark, sample)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)
