"""Near-duplicate document clustering using a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen (2018). Each distinct shingle set gets a MinHash signature
and starts at the root of several independent trees. A node samples a few signature positions and
routes each member to one child per position, keyed by the member's token at that position. Similar
sets tend to land in the same nodes. Once a node is small enough, its members are compared pairwise
on their full shingle sets, and tasks emit only the edges that merge two components.

Nodes in different trees often contain nearly the same sets, so they are merged into a *pool* and
compared once. A pool with many near-duplicates of one text would never shrink, so members of a
large pool are also compared with a single pivot. After that, only members outside the largest known
component count towards the pool size. These are compared with all members, so the optimization
loses no edges.

A pool that is still large at the leaves, e.g. because of widely shared boilerplate, becomes the
root of a new generation of trees. The exception is a *dense* pool, whose pairs co-occur in several
leaves: further branching would add work, so it is compared tile by tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from txnlens.functions.columns import unique_column_name
from txnlens.llm import arrays
from txnlens.llm.components import connected_components
from txnlens.llm.frames import choose_num_groups, map_groups, row_key, with_text_results
from txnlens.llm.shingles import (
    SKETCH_SCHEMA,
    SIGNATURE_LENGTH,
    shingle_sets,
    similar_pairs,
    sketch,
)
from txnlens.operators.scale import union_all
from txnlens.sinks.tables import write_scratch
from txnlens.workspace import materialize, materialize_and_measure

# Sets are compared in tiles of two chunks. Chunks are sized by weight, so long documents count more.
_CHUNK = 192
_SHINGLES_PER_WEIGHT = 4096
# Maximum size of a small pool, in chunks, before and after the pivot comparison.
_SMALL_POOLS = (2, 16)
# Trees are expanded a few levels per step, and their nodes are evaluated after each step.
_STEPS = 3
_LEVELS_PER_STEP = 3
# Pools remaining after this many generations fall back to exhaustive comparison.
_GENERATIONS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and target recall for pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and recall lie between 0 and 1"
            )

    def trees(self, generation: int = 0) -> int:
        """Return the number of trees needed to reach the target recall at the maximum depth.

        All trees share one signature, so the miss probability is averaged over the number of
        matching tokens. Each generation may use 90% of the remaining false-negative budget.
        """
        match_rates = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        match_pmf = np.polynomial.polynomial.polypow(
            [1 - self.threshold, self.threshold], SIGNATURE_LENGTH
        )
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros(SIGNATURE_LENGTH + 1)
        for _ in range(_STEPS * _LEVELS_PER_STEP):
            child_miss_prob = 1 - match_rates * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        for num_trees in range(1, 100_000):
            if (
                match_pmf @ miss_prob**num_trees
                <= (1 - self.recall) * 0.9 * 0.1**generation
            ):
                return num_trees
        raise ValueError(f"a recall of {self.recall} is out of reach at this threshold")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text forms a single shingle. Two documents share an edge if their
    Jaccard similarity is at least the threshold. ``component_id`` is the smallest id in the
    connected component, and the document with that id is kept.

    Null texts and texts without words match nothing. Rows that share an id are each evaluated on
    their own text. A row with a null id is kept unless its component contains a non-null id.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated on id and text."""
    key_col = unique_column_name(docs, "key")
    count_col = unique_column_name(docs, "times")
    kept_by_key = (
        _assign_duplicate_groups(docs, similarity)
        .filter("kept")
        .groupBy(col("key").alias(key_col))
    )
    kept_docs = docs.withColumn(key_col, row_key()).join(
        materialize(kept_by_key.agg(count("*").alias(count_col))), key_col
    )
    deduplicated = (
        kept_docs.filter(col(count_col) > 1)
        .drop(key_col, count_col)
        .dropDuplicates(["doc_id", "text"])
    )
    return (
        kept_docs.filter(col(count_col) == 1)
        .drop(key_col, count_col)
        .union(deduplicated)
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), col("text").cast("string"))
    sketched = with_text_results(
        texts, partial(sketch, width=similarity.shingle_words), SKETCH_SCHEMA
    )
    sketches = materialize(sketched.drop("text"))
    weight = least(ceil(F.max("n_shingles") / _SHINGLES_PER_WEIGHT), lit(_CHUNK))
    sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("first_id"),
            any_value("tokens").alias("tokens"),
            weight.alias("weight"),
        )
        .withColumn("set_no", monotonically_increasing_id())
    )
    roots = connected_components(_links(sets, texts, similarity)).toDF("set_no", "root")
    sets_with_root = materialize(
        sets.join(roots, "set_no", "left").select(
            "set_digest", "first_id", coalesce("root", "set_no").alias("root")
        )
    )
    component_ids = materialize(
        sets_with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    component_id = coalesce("component_id", "key.doc_id")
    return sketches.join(
        sets_with_root.join(component_ids, "root"), "set_digest", "left"
    ).select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def _links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set_no`` edges spanning each component. ``label`` is a member's known component."""
    members = sets.withColumns({"label": col("set_no"), "node": lit(0)})
    edges = []
    for generation, step in product(range(_GENERATIONS), range(_STEPS)):
        if step == 0:
            tree_ids = explode(sequence(lit(1), lit(similarity.trees(generation))))
            members = members.withColumn("tree", tree_ids)
            members = members.withColumn(
                "node", xxhash64("node", "tree", lit(generation))
            )
        for _ in range(_LEVELS_PER_STEP):
            members = _branch(members, similarity.threshold)
        members = _assign_pools(_filter_multi_group_nodes(members))
        if not edges:
            # Only the candidate sets are needed from here on, a small fraction of the corpus.
            candidates = sets.join(members, "set_no", "left_semi").drop(
                "set_digest", "first_id"
            )
            sets = materialize(
                texts.join(candidates, "key").drop("key").dropDuplicates(["set_no"])
            )

        at_leaves = step == _STEPS - 1
        pool_members = materialize(members.drop("node").distinct())
        can_branch = lit(not at_leaves) | (
            ~col("dense") & lit(generation < _GENERATIONS - 1)
        )
        for max_chunks, can_defer in zip(_SMALL_POOLS, (lit(True), can_branch)):
            new_edges, pool_members = _compare_pools(
                pool_members, sets, similarity, max_chunks, can_defer
            )
            edges.append(new_edges)
            if pool_members is None:
                return union_all(edges)
        if at_leaves:
            members = pool_members.withColumn("node", col("pool"))
        else:
            nodes = members.select("node", "pool", "set_no")
            members = write_scratch(nodes.join(pool_members, ["pool", "set_no"]))
        members = members.join(sets.select("set_no", "tokens"), "set_no")
    return union_all(edges)


def _compare_pools(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    max_chunks: int,
    can_defer: Column,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges found and the members of pools that are still too large, if any."""
    pools, plan_metrics = materialize_and_measure(
        _select_probes(members, max_chunks, can_defer),
        large=count_if("large"),
        load=zeroifnull(F.sum("load")),
    )
    num_tasks = choose_num_groups(sets.sparkSession, plan_metrics["load"], 4 * _CHUNK)
    tiled = _partition_into_tiles(members.join(pools, "pool"), num_tasks)
    tiled = tiled.join(sets.select("set_no", "text"), "set_no")
    compare = partial(_compare_tiles, similarity)
    edges = materialize(map_groups(tiled, "task", compare, "set_no long, label long"))
    if not plan_metrics["large"]:
        return edges, None
    # Unlike a checkpoint, writing a table resets the plan size estimate inflated by these joins.
    return edges, write_scratch(
        members.join(pools.filter("large"), "pool", "left_semi")
        .join(
            edges.groupBy("set_no").agg(F.min("label").alias("joined")),
            "set_no",
            "left",
        )
        .withColumn("label", least("label", "joined"))
        .drop("joined")
    )


def _branch(members: DataFrame, threshold: float) -> DataFrame:
    """Route each member to its child nodes in the next tree level.

    Each node samples 1 / threshold signature positions on average, so a pair at the threshold
    shares one child in expectation.
    """
    extra_child_prob, min_children = math.modf(1 / threshold)
    has_extra_child = pmod(xxhash64("node"), lit(1024)) < extra_child_prob * 1024
    token = col("tokens")[
        pmod(xxhash64("node", "pick"), lit(SIGNATURE_LENGTH)).cast("int")
    ]
    return members.withColumn(
        "pick",
        explode(sequence(lit(1), int(min_children) + has_extra_child.cast("int"))),
    ).withColumn("node", xxhash64("node", "pick", token))


def _num_chunks(weight: Column) -> Column:
    """Return the number of chunks needed for ``weight``, which is also the tile count per set."""
    return ceil(weight / _CHUNK)


def _filter_multi_group_nodes(members: DataFrame) -> DataFrame:
    """Keep members of multi-component nodes, adding each node's size and minimum ``set_no``."""
    members = members.select("node", "set_no", "label", "weight")
    node_stats = members.groupBy("node").agg(
        F.min("set_no").alias("first"),
        F.sum("weight").alias("size"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    return materialize(
        members.join(materialize(node_stats.filter("mixed").drop("mixed")), "node")
    )


def _assign_pools(members: DataFrame) -> DataFrame:
    """Add ``pool``: the node's family, or the node itself if merging would shuffle more data.

    A node's family is the smallest ``set_no`` that shares any node with its own smallest set.
    """
    families = members.groupBy("set_no").agg(F.min("first")).toDF("first", "family")
    members = materialize(members.join(materialize(families), "first"))
    merged_cost = F.sum("weight").cast("double") * _num_chunks(F.sum("weight"))
    merge_gains = (
        members.groupBy("family", "set_no", "weight")
        .agg(F.sum(_num_chunks(col("size"))).cast("double").alias("copies"))
        .groupBy("family")
        .agg((F.sum(col("weight") * col("copies")) / merged_cost).alias("gain"))
    )
    pool_exprs = ("if(gain >= 1, family, node) AS pool", "gain >= 2 AS dense")
    members_with_gain = members.join(materialize(merge_gains), "family")
    return materialize(
        members_with_gain.selectExpr(*pool_exprs, "node", "set_no", "label", "weight")
    )


def _select_probes(members: DataFrame, max_chunks: int, can_defer: Column) -> DataFrame:
    """Select each pool's *probes*, the members to compare against the entire pool.

    A pool that is still large uses a single pivot. Other pools use every member outside the largest
    component, since comparisons within a component are redundant.
    """
    components = members.groupBy("pool", "dense", "label").agg(
        F.sum("weight").alias("weight"), F.min("set_no").alias("first")
    )
    pools = components.groupBy("pool", "dense").agg(
        F.sum("weight").cast("double").alias("total"),
        F.max(struct("weight", "label")).alias("largest"),
        F.min("first").alias("pivot"),
    )
    remaining_weight = col("total") - col("largest.weight")
    is_large = can_defer & (remaining_weight > max_chunks * _CHUNK)
    probe_weight = when(is_large, 1).otherwise(remaining_weight)
    other_weight = col("total") - probe_weight
    return pools.select(
        "pool",
        "pivot",
        is_large.alias("large"),
        col("largest.label").alias("largest_label"),
        _num_chunks(probe_weight).alias("probe_chunks"),
        _num_chunks(other_weight).alias("other_chunks"),
        (
            col("total") * _num_chunks(probe_weight)
            + probe_weight * (_num_chunks(other_weight) - 1)
        ).alias("load"),
    )


def _partition_into_tiles(members: DataFrame, num_tasks: int) -> DataFrame:
    """Pair each probe chunk with every other chunk in its pool; return one row per tile and set."""
    is_probe = when(col("large"), col("set_no") == col("pivot")).otherwise(
        col("label") != col("largest_label")
    )
    probe_chunks = col("probe_chunks")
    other_chunks = col("other_chunks")
    set_hash = xxhash64("set_no")
    chunk = when(is_probe, pmod(set_hash, probe_chunks)).otherwise(
        probe_chunks + pmod(set_hash, other_chunks)
    )
    paired_chunks = sequence(
        lit(0), when(is_probe, probe_chunks + other_chunks).otherwise(probe_chunks) - 1
    )
    # Number a pool's tiles consecutively to spread them across tasks.
    base_tile_id = shiftrightunsigned(xxhash64("pool"), 2)
    tile_id = (
        base_tile_id
        + greatest("chunk", "partner") * probe_chunks
        + least("chunk", "partner")
    )
    return (
        members.select(
            "*", chunk.alias("chunk"), explode(paired_chunks).alias("partner")
        )
        .filter("chunk != partner")
        .select(
            "set_no",
            "label",
            tile_id.alias("tile"),
            (tile_id % num_tasks).cast("int").alias("task"),
        )
    )


def _compare_tiles(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[dict]:
    """Compare sets within each tile, merge matching components and yield the changed labels."""
    members = members.sort_by("tile")
    sets = shingle_sets(members["text"], similarity.shingle_words)
    old_labels = members["label"].to_numpy()
    new_labels = old_labels.copy()
    tile_starts = np.flatnonzero(arrays.run_starts(members["tile"].to_numpy()))
    for start, stop in pairwise([*tile_starts, len(members)]):
        labels = new_labels[start:stop]
        adjacency = similar_pairs(sets[start:stop], similarity.threshold)
        for neighbors in adjacency[
            (adjacency & (labels[:, None] != labels)).any(axis=1)
        ]:
            neighbor_labels = labels[neighbors]
            if neighbor_labels.min() < neighbor_labels.max():
                labels[np.isin(labels, neighbor_labels)] = neighbor_labels.min()
    changed = new_labels != old_labels
    yield {"set_no": members["set_no"].filter(changed), "label": new_labels[changed]}
