"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from txnlens.sinks.tables import write_scratch
from txnlens.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Root nodes, which would be their own label, are omitted. ``edges`` must have two columns of the
    same orderable type. Edges are undirected; self-loops and edges with a null endpoint are
    ignored.

    Each iteration hooks every node to its smallest neighbour, shortcuts parent edges to the
    grandparent, and rewires the other edges to their endpoints' parents, until every component is
    a star (Liu and Tarjan, 2019). Path lengths halve each iteration and the edge count never grows.
    Edges of high-degree nodes are aggregated before the shuffle, and both sides of each join are
    materialized, which lets Spark split skewed partitions.
    """
    src, dst = col("one"), col("other")
    canonical_cols = [
        greatest(src, dst).alias("node"),
        least(src, dst).alias("neighbour"),
    ]
    edges = (
        edges.toDF("one", "other").filter(src != dst).select(*canonical_cols).distinct()
    )
    edges, num_changed = _materialize_edges(edges.withColumn("moved", lit(True)))
    while num_changed:
        parents = materialize(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        # Force a sort-merge join: edges compress so well that Spark would broadcast far too much.
        parents = parents.hint("merge")
        is_parent_edge = col("neighbour") == col("parent")
        rewired = (
            edges.join(parents, "node")
            .join(parents.toDF("neighbour", "above"), "neighbour", "left")
            .select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
                coalesce("above", "neighbour").alias("other"),
                (~is_parent_edge | col("above").isNotNull()).alias("moved"),
            )
        )
        edges, num_changed = _materialize_edges(
            rewired.filter(src != dst).select(*canonical_cols, "moved")
        )
    return edges.groupBy("node").agg(F.min("neighbour").alias("component"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Write the edges to a scratch table and return it with the number of changed edges.

    A checkpoint would retain Spark's size estimate, which every join multiplies. After a dozen
    iterations, computing the estimate alone would take minutes.
    """
    observation = Observation()
    materialized = write_scratch(
        edges.observe(observation, count_if("moved").alias("moved")).drop("moved")
    )
    return materialized, observation.get["moved"]
