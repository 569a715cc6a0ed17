"""Predict each customer's repurchase probability from recency, frequency and monetary value.

The last period of the data is held out. The model is trained on RFM features as of one period
before the cutoff, labelled by whether the customer purchased again by the cutoff. It then scores
the features as of the cutoff and is evaluated on the holdout period. With less than two periods
before the cutoff, the available history is split in half into feature and label windows.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    make_dt_interval,
    when,
)

from txnlens.functions.money import to_cents
from txnlens.operators import rfm
from txnlens.operators.mapping import require_analysis_ready
from txnlens.operators.scale import running_total, with_group_totals
from txnlens.workspace import materialize

logger = logging.getLogger(__name__)

HORIZON_DAYS = 90

_PERIODS_BACK = (2, 1)
_FEATURES = ("sqrt(recency)", "log1p(frequency)", "log1p(greatest(monetary, 0))")


@dataclass(frozen=True)
class RepurchaseModel:
    """Coefficients of a fitted logistic regression model."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self) -> Column:
        terms = (
            expr(feature) * weight for feature, weight in zip(_FEATURES, self.weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions and evaluation metrics. ``auc`` is None unless both classes occur."""

    predictions: DataFrame
    model: RepurchaseModel
    auc: float | None
    brier_score: float | None


def _build_snapshots(lines: DataFrame, horizon_days: int) -> list[DataFrame]:
    """Build training and holdout snapshots of features and labels from a shared aggregation."""
    dated_lines = lines.filter("invoice_date IS NOT NULL")
    invoice_date = col("invoice_date")
    horizon = make_dt_interval(lit(horizon_days))
    cutoff = F.max(invoice_date) - horizon
    split_date = cutoff - least(horizon, F.abs(cutoff - F.min(invoice_date)) / 2)
    period_index = (
        when(invoice_date > col("_cutoff"), 0)
        .when(invoice_date > col("_split"), 1)
        .otherwise(2)
    )
    lines_with_period = with_group_totals(
        dated_lines, (), {"_cutoff": cutoff, "_split": split_date}
    ).withColumns({"age": period_index, "cents": to_cents(col("total_price"))})
    order_aggs, customer_aggs = [], []
    for lag in _PERIODS_BACK:
        order_aggs += [
            f"max(if(age >= {lag}, invoice_date, NULL)) AS seen_{lag}",
            f"sum(if(age >= {lag}, cents, NULL)) AS cents_{lag}",
            f"count_if(age = {lag - 1} AND quantity > 0) AS later_{lag}",
        ]
        customer_aggs.append(
            f"""struct(max(seen_{lag}) AS last_seen, count(invoice_no, seen_{lag}) AS frequency,
                       sum(cents_{lag}) AS cents, sum(later_{lag}) > 0 AS bought_again
                ) AS totals_{lag}"""
        )
    orders = lines_with_period.groupBy("customer_id", "invoice_no").agg(
        *map(expr, order_aggs)
    )
    totals = materialize(orders.groupBy("customer_id").agg(*map(expr, customer_aggs)))

    def build_snapshot(lag: int) -> DataFrame:
        snapshot_df = totals.select("customer_id", f"totals_{lag}.*").filter(
            "last_seen IS NOT NULL"
        )
        totals_with_latest = with_group_totals(
            snapshot_df, (), {"latest": F.max("last_seen")}
        )
        metrics_df = rfm.with_rfm_metrics(
            totals_with_latest.filter("customer_id IS NOT NULL")
        )
        return metrics_df.select("customer_id", *rfm.RFM_METRICS, "bought_again")

    return [build_snapshot(lag) for lag in _PERIODS_BACK]


def fit(examples: DataFrame) -> RepurchaseModel:
    """Fit a logistic regression on RFM features with ``bought_again`` as the label.

    Falls back to an intercept-only model if either class is missing.
    """
    train_df = materialize(
        examples.select(
            array_to_vector(array(*map(expr, _FEATURES))).alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
    )
    positives, negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (positives and negatives):
        logger.warning(
            "of %d customers to learn from, %d bought again",
            positives + negatives,
            positives,
        )
        return RepurchaseModel(
            math.log((positives + 0.5) / (negatives + 0.5)), (0.0,) * len(_FEATURES)
        )
    lr_model = LogisticRegression(regParam=0.01, tol=1e-3).fit(train_df)
    return RepurchaseModel(lr_model.intercept, tuple(map(float, lr_model.coefficients)))


def _evaluate_predictions(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return the ROC AUC and the Brier score (mean squared error)."""
    label = col("bought_again")
    probability = col("buy_probability")
    threshold_stats = predictions.groupBy(probability).agg(
        count_if(label).cast("double").alias("buyers"),
        count_if(~label).cast("double").alias("others"),
        F.sum(F.pow(probability - label.cast("int"), 2)).alias("error"),
    )
    return tuple(
        running_total(threshold_stats, "buy_probability", col("others"), "so_far")
        .selectExpr(
            "try_divide(sum(buyers * (so_far - others / 2)), sum(buyers) * sum(others))",
            "sum(error) / sum(buyers + others)",
        )
        .first()
    )


def backtest(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> BacktestResult:
    """Hold out the last ``horizon_days`` days, train on the rest and evaluate on the holdout."""
    train_df, holdout_df = _build_snapshots(
        require_analysis_ready(lines, "rfm"), horizon_days
    )
    model = fit(train_df)
    predictions = holdout_df.withColumn("buy_probability", model.probability())
    auc, brier_score = _evaluate_predictions(predictions)
    logger.info(
        "%s on the last %d days: AUC %s, Brier score %s",
        model,
        horizon_days,
        auc,
        brier_score,
    )
    return BacktestResult(predictions, model, auc, brier_score)
