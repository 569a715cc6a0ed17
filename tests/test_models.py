"""Tests for the invariants of clustering, the repurchase model and narrative generation."""

import io
import json
import urllib.error
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, create_df, collect_rows, run_sql, sample_dir
from txnlens.errors import NarrationError
from txnlens.operators import clustering, narratives, repurchase
from txnlens.queries import customers, customers_sql, shops, shops_sql
from txnlens.queries.common_sql import LEDGER, segment_customers
from txnlens.sources.catalog import load_ledger


@pytest.mark.parametrize("tolerance", [0.02, 0])
def test_clusters_converge_with_inertia_no_higher_than_segments(
    spark, data_dir, tolerance
):
    sql = f"""SELECT customer_id, recency, frequency, monetary, segment
              FROM ({customers_sql.RFM_SCORES}) WHERE recency IS NOT NULL ORDER BY 1"""
    if tolerance:
        clusters_df = customers.rfm_clusters(spark, data_dir)
    else:
        clusters_df = clustering.refine_segments(
            customers.rfm_scores(spark, data_dir), tolerance
        )
    segment_rows = run_sql(sql, data_dir)[1]
    cluster_rows = sorted(collect_rows(clusters_df))
    assert_same_rows(
        [row[:4] for row in cluster_rows], [row[:4] for row in segment_rows]
    )
    features = np.array(
        [(r, np.log1p(f), np.log1p(max(m, 0))) for _, r, f, m, _ in cluster_rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(rows):
        labels, assignments = np.unique([row[4] for row in rows], return_inverse=True)
        centroids = np.array(
            [features[assignments == n].mean(axis=0) for n in range(len(labels))]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return sq_distances[np.arange(len(features)), assignments], sq_distances.min(
            axis=1
        )

    assigned_sq_distances, nearest_sq_distances = compute_squared_distances(
        cluster_rows
    )
    assert {row[4] for row in cluster_rows} <= set(range(8))
    assert (
        assigned_sq_distances <= nearest_sq_distances + 1e-9
    ).mean() >= 1 - tolerance
    assert (
        assigned_sq_distances.sum() <= compute_squared_distances(segment_rows)[0].sum()
    )


def test_models_return_no_rows_without_customers(spark, barren):
    assert customers.rfm_clusters(spark, barren).isEmpty()
    assert customers.repurchase_model(spark, barren).isEmpty()


def auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_repurchase_features_exclude_data_after_cutoff(spark, data_dir):
    cutoff = "(SELECT max(invoice_date) - INTERVAL 90 DAYS FROM ledger_lines)"
    sql = f"""
        SELECT customer_id, recency, frequency, monetary,
               EXISTS (FROM ledger_lines l WHERE l.customer_id = c.customer_id AND quantity > 0
                                             AND invoice_date > {cutoff})
        FROM ({segment_customers(f"FROM ({LEDGER}) WHERE invoice_date <= {cutoff}")}) c"""
    actual = collect_rows(customers.repurchase_model(spark, data_dir))
    assert_same_rows([row[:5] for row in actual], run_sql(sql, data_dir)[1])
    assert all(0 <= row[5] <= 1 for row in actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_outperforms_recency_baseline_on_holdout(spark, scale):
    result = repurchase.backtest(load_ledger(spark, sample_dir(scale)))
    columns = ("buy_probability", "recency", "bought_again")
    probabilities, recencies, labels = zip(*collect_rows(result.predictions, *columns))
    assert result.auc == pytest.approx(auc(probabilities, labels), abs=1e-12)
    assert result.auc > auc([-days for days in recencies], labels)


def test_model_trains_on_history_shorter_than_two_periods(spark):
    lines_df = load_ledger(spark, sample_dir("sf0.1"))
    start = lines_df.agg(F.max("invoice_date")).first()[0] - timedelta(days=170)
    result = repurchase.backtest(
        lines_df.filter(f"invoice_date > TIMESTAMP_NTZ '{start}'")
    )
    recencies, labels = zip(
        *collect_rows(result.predictions, "recency", "bought_again")
    )
    assert all(result.model.weights) and result.auc > auc(
        [-days for days in recencies], labels
    )


def test_single_class_data_fits_intercept_only(spark):
    schema = "recency int, frequency long, monetary double, bought_again boolean"
    model = repurchase.fit(
        create_df(spark, schema, [(n, n, 1.0, False) for n in range(9)])
    )
    assert model.intercept == pytest.approx(-np.log(19)) and not any(model.weights)


def test_holdout_data_does_not_leak_into_training(spark, sample):
    lines_df = load_ledger(spark, sample)
    cutoff = lines_df.agg(F.max("invoice_date")).first()[0] - timedelta(days=90)
    mask = f"invoice_date > TIMESTAMP_NTZ '{cutoff}' AND hash(customer_id) % 2 = 0"
    masked_df = lines_df.withColumn(
        "customer_id", expr(f"if({mask}, NULL, customer_id)")
    )
    baseline_result = repurchase.backtest(lines_df)
    masked_result = repurchase.backtest(masked_df)
    assert masked_result.model.weights == pytest.approx(baseline_result.model.weights)
    assert masked_result.auc < baseline_result.auc


def test_each_shop_narrative_includes_its_own_metrics(spark, data_dir):
    sql = f"""SELECT shop_id, count(*), any_value(peak_month)
              FROM ({shops_sql.SHOP_CUSTOMER_SEGMENTS})
              JOIN ({shops_sql.SHOP_SALES_OVERVIEW}) USING (shop_id) GROUP BY 1"""
    rows_by_shop = {
        row.shop_id: row for row in shops.report_narratives(spark, data_dir).collect()
    }
    expected = run_sql(sql, data_dir)[1]
    assert len(rows_by_shop) == len(expected)
    for shop_id, customer_count, peak_month in expected:
        for text in (rows_by_shop[shop_id].prompt, rows_by_shop[shop_id].narrative):
            assert (
                f"Customers: {customer_count:,}." in text
                and f"best month {peak_month}" in text
            )
        assert rows_by_shop[shop_id].written_by == "template"


def test_failed_request_falls_back_to_template_unless_all_fail(spark, log):
    # Stub model that times out on one shop's prompt.
    def fake_model(prompt):
        if "Lamp" in prompt:
            raise TimeoutError("too slow")
        return "Sell more mugs."

    rows = [(1, "top_revenue", 1, "Mug", 5.0), (2, "top_revenue", 1, "Lamp", 9.0)]
    facts_df = create_df(
        spark, "shop int, fact string, rank_no int, item string, figure double", rows
    )
    first, second = sorted(
        narratives.write_narratives(facts_df, ["shop"], fake_model).collect()
    )
    assert (first.narrative, first.written_by, first.error) == (
        "Sell more mugs.",
        "model",
        None,
    )
    assert (second.written_by, second.error) == ("template", "TimeoutError: too slow")
    assert (
        "Keep Lamp in stock." in second.narrative
        and "1 of 2 requests failed" in log.text
    )
    with pytest.raises(NarrationError, match="too slow"):
        narratives.write_narratives(facts_df.filter("shop = 2"), ["shop"], fake_model)


def test_chat_client_retries_when_rate_limited(monkeypatch):
    # The URL, API key and response are fake; no network request is made.
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise urllib.error.HTTPError(request.full_url, 429, "slow down", None, None)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "Fine."}}]}))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    monkeypatch.setenv("TXNLENS_API_KEY", "made-up")
    assert (
        narratives.ChatModel("https://example.invalid/v1/", "any")("Well?") == "Fine."
    )
    assert requests[1].full_url == "https://example.invalid/v1/chat/completions"
    assert requests[1].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[1].data)["messages"] == [
        {"role": "user", "content": "Well?"}
    ]
