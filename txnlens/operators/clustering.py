"""Refine the eight mean-split RFM segments with k-means clustering.

K-means is initialized from the segment centroids, so results are deterministic and within-cluster
variance never exceeds that of the segments. MLlib's DataFrame API isn't used because it picks
initial centroids at random and offers no way to set them.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, stddev_pop, when

from txnlens.operators.rfm import RFM_METRICS, segment_position
from txnlens.operators.scale import with_group_totals
from txnlens.workspace import materialize

logger = logging.getLogger(__name__)

_FEATURES = {
    "x": "double(recency)",
    "y": "log1p(frequency)",
    "z": "log1p(greatest(monetary, 0))",
}
_NUM_CLUSTERS = 8

Centroids = dict[int, list[float]]


def _standardize_features(customers_df: DataFrame) -> DataFrame:
    """Compute feature z-scores for customers with non-null recency; constant features become 0."""
    feature_exprs = {feature: expr(sql) for feature, sql in _FEATURES.items()}
    features_df = customers_df.filter("recency IS NOT NULL").withColumns(
        {**feature_exprs, "segment_no": segment_position("segment") - 1}
    )
    stats = {}
    for feature in _FEATURES:
        stats[f"{feature}_mean"] = avg(feature)
        stats[f"{feature}_deviation"] = when(
            F.max(feature) > F.min(feature), stddev_pop(feature)
        )
    return with_group_totals(features_df, (), stats).selectExpr(
        "customer_id",
        *RFM_METRICS,
        "segment_no",
        *(
            f"zeroifnull(({feature} - {feature}_mean) / {feature}_deviation) AS {feature}"
            for feature in _FEATURES
        ),
    )


def _nearest_centroid_sql(centroids: Centroids) -> str:
    """Build SQL for the index of the nearest centroid, breaking ties by lowest index.

    The nearest centroid c maximizes p.c - c.c / 2, which is linear in the point p.
    """

    def build_score_sql(centroid: list[float]) -> str:
        dot_product = " + ".join(
            f"{feature} * {value!r}D" for feature, value in zip(_FEATURES, centroid)
        )
        return f"{dot_product} - {sum(value * value for value in centroid) / 2!r}D"

    scores = (
        build_score_sql(centroids[i]) if i in centroids else "NULL"
        for i in range(_NUM_CLUSTERS)
    )
    scores_sql = f"cast(array({', '.join(scores)}) AS array<double>)"
    return f"int(array_position({scores_sql}, array_max({scores_sql}))) - 1"


def refine_segments(customers_df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Assign a ``cluster_no`` from 0 to 7 to every customer with non-null recency.

    Iterates until the fraction of reassigned customers falls below ``tolerance``. Every
    reassignment reduces within-cluster variance, so convergence is guaranteed. Each iteration is
    a single aggregation that returns at most eight rows.
    """
    features_df = materialize(_standardize_features(customers_df))
    agg_exprs = (
        array(*map(avg, _FEATURES)).alias("centre"),
        F.count("*").alias("members"),
        expr("count_if(no <> earlier) AS moved"),
    )
    assignment_sql = prev_assignment_sql = "segment_no"
    for iteration in count():
        assigned_df = features_df.selectExpr(
            *_FEATURES, f"{assignment_sql} AS no", f"{prev_assignment_sql} AS earlier"
        )
        clusters = assigned_df.groupBy("no").agg(*agg_exprs).collect()
        num_customers = sum(c.members for c in clusters)
        num_reassigned = sum(c.moved for c in clusters)
        # Never return the initial segments: they may put identical points in different clusters.
        if not num_customers or (
            iteration > 1 and num_reassigned < max(tolerance * num_customers, 1)
        ):
            logger.info("clusters settled after %d passes", iteration)
            break
        prev_assignment_sql = assignment_sql
        assignment_sql = _nearest_centroid_sql({c.no: c.centre for c in clusters})
    return features_df.selectExpr(
        "customer_id", *RFM_METRICS, f"{prev_assignment_sql} AS cluster_no"
    )
