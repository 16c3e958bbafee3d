"""Iterative algorithms on user graphs, implemented as joins and aggregations.

Undirected ``edges`` have one row per pair, with ``low_id < high_id``. Each iteration is materialized to shared storage
to truncate lineage and survive executor loss. Joins on high-degree nodes use ``skew.lookup_join``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_if, sum_columns
from daybrief.operators.skew import (
    can_broadcast,
    find_hot_keys,
    lookup_join,
    lookup_joins,
    salted_join,
    replicate_hot_rows,
    with_salt,
)
from daybrief.storage.workspace import cached, materialize

DAMPING = 0.85
RANK_TOLERANCE = 0.005
RANK_STEPS_PER_PASS = 6

# By this pass, subgraphs with few outgoing edges are still gaining score at a known rate. Adding their remaining
# gain at once (power extrapolation; Haveliwala et al., 2003) saves about a quarter of the steps.
RANK_EXTRAPOLATE_AFTER = 3

# Two clusters can merge if the share of the less cohesive one's edges that lead into the other is at least this
# fraction of the other's cohesion (its share of internal edges).
MIN_ATTACHMENT = 0.2

# A node with this many times another's degree shares almost none of its neighbours and is a hub relative to it.
HUB_RATIO = 20
NEIGHBOURHOOD_HASHES = 16


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the ``degree`` of each ``node``."""
    return (
        edges.select(_explode_endpoints())
        .groupBy("node")
        .agg(F.count("*").alias("degree"))
    )


def with_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a node attribute to the edges as ``low_<column>`` and ``high_<column>``; null for unmatched endpoints."""
    lookups = {
        f"{side}_id": nodes.select("node", column).toDF(
            f"{side}_id", f"{side}_{column}"
        )
        for side in ("low", "high")
    }
    return lookup_joins(edges, lookups, "left")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Each pass merges every node into the two-hop neighbour that comes first in hash order, then contracts the
    graph. The graph shrinks geometrically, even along chains of consecutive ids.
    """
    low, high = F.col("low_id"), F.col("high_id")
    leader = (
        F.when(F.xxhash64(low) <= F.xxhash64(high), low).otherwise(high).alias("leader")
    )
    merges = []
    while True:
        labels = (
            edges.select(_explode_endpoints(), leader)
            .groupBy("node")
            .agg(F.min_by("leader", F.xxhash64("leader")))
        )
        labels = materialize(labels.toDF("node", "label"))
        merges.append(materialize(_relabel(labels, "label", labels)))
        edges = materialize(_contract_edges(edges, merges[-1]).distinct())
        if edges.isEmpty():
            return _compose_merges(merges)


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` in a forest, given its ``parent`` (null for a root).

    Uses pointer jumping, so a depth of d takes about log2(d) passes.
    """
    state = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NOT NULL AS open",
    )
    while True:
        ancestors = state.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS further",
            "open AS still_open",
        )
        updated = lookup_join(state.filter("open"), ancestors, "root").selectExpr(
            "node",
            "next_root AS root",
            "depth + further AS depth",
            "still_open AS open",
        )
        state = materialize(state.filter("NOT open").unionByName(updated))
        if state.filter("open").isEmpty():
            return state.drop("open")


def detect_communities(
    edges: DataFrame, min_attachment: float = MIN_ATTACHMENT
) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its community, a dense and connected cluster.

    Uses affinity clustering (Bateni et al., 2017): each cluster merges with its closest neighbour, level by level,
    until no merge qualifies. A merge must improve modularity, measured against the internal density of the more
    cohesive cluster instead of the whole graph's. The criterion is thus independent of graph and community size,
    and a hub connected to every node does not cause communities to merge. On the first level, where all edges have
    equal weight, a node prefers the neighbour with which it shares the most neighbours.
    """
    clusters = materialize(
        compute_degrees(edges).selectExpr(
            "node", "degree AS volume", "1L AS size", "0L AS inside"
        )
    )
    cluster_edges = materialize(_with_overlap(edges)).withColumn("weight", F.lit(1))
    merges = [clusters.selectExpr("node", "node AS label")]
    while True:
        parents = materialize(
            _find_closest_neighbours(cluster_edges, clusters, min_attachment)
        )
        if parents.isEmpty():
            return _compose_merges(merges)
        labels = find_roots(parents).selectExpr("node", "root AS label")
        contracted_edges = (
            _contract_edges(cluster_edges, labels)
            .groupBy("low_id", "high_id")
            .agg(*sum_columns("weight"))
        )
        cluster_edges = materialize(contracted_edges).withColumn("overlap", F.lit(0))
        members = _relabel(clusters, "node", labels)
        cut_weights = cluster_edges.select(_explode_endpoints(), "weight")
        totals = (
            members.unionByName(cut_weights, True)
            .groupBy("node")
            .agg(*sum_columns("volume", "size", "weight"))
        )
        clusters = materialize(
            totals.selectExpr("node", "volume", "size", "volume - weight AS inside")
        )
        merges.append(labels)


def compute_page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node``, normalized to mean 1.

    ``edges`` should be materialized and have ``source``, ``target`` and ``weight`` columns. Redistributing the rank
    of dangling nodes only scales all scores uniformly, so it is skipped and the scores are normalized at the end.
    Updates decay geometrically, so a score's latest change estimates its remaining error. Iteration stops once the
    relative error of every score is within ``tolerance``.
    """
    hot_keys = find_hot_keys(edges, "source")
    transitions = materialize(_normalize_edge_weights(edges, hot_keys))
    scores = transitions.filter(F.col("share") == 0).select(
        "source", F.lit(1.0).alias("score")
    )
    if can_broadcast(transitions):
        return _iterate_ranks(
            scores,
            lambda df: df.join(F.broadcast(transitions), "source"),
            damping,
            tolerance,
        )
    # Partition, sort and cache the edges once, so each step shuffles only the scores.
    keys = ["source", "salt"]
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        with_salt(transitions, "source", hot_keys)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    ) as salted:
        salted.count()
        return _iterate_ranks(
            scores,
            lambda df: salted.join(replicate_hot_rows(df, "source", hot_keys), keys),
            damping,
            tolerance,
        )


def _iterate_ranks(
    scores: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    score = F.col("score")
    decay = damping**RANK_STEPS_PER_PASS
    updated_score = (F.sum(F.col("share") * score) * damping + 1).alias("score")
    correction = (score - F.col("earlier")) * (decay / (1 - decay))
    for pass_number in count(1):
        previous_scores = scores.withColumnRenamed("score", "earlier")
        for _ in range(RANK_STEPS_PER_PASS):
            scores = (
                join_edges(scores)
                .groupBy("target")
                .agg(updated_score)
                .toDF("source", "score")
            )
        scores = materialize(scores.join(previous_scores, "source"))
        error, mean = scores.agg(F.max(F.abs(correction / score)), F.avg(score)).first()
        if error is None or error <= tolerance:
            return scores.select(
                F.col("source").alias("node"), (score / F.lit(mean)).alias("score")
            )
        scores = scores.select(
            "source",
            (
                score + correction if pass_number == RANK_EXTRAPOLATE_AFTER else score
            ).alias("score"),
        )


def _normalize_edge_weights(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Compute each edge's ``share`` of its source's weight. Zero-weight self-loops retain nodes with no incoming edges."""
    endpoints = F.posexplode(F.array("source", "target")).alias("side", "source")
    out_weight = sum_if(F.col("side") == 0, "weight").alias("sent")
    nodes = edges.select(endpoints, "weight").groupBy("source").agg(out_weight)
    normalized = salted_join(edges, nodes, "source", hot_keys).selectExpr(
        "source", "target", "weight / sent AS share"
    )
    return normalized.unionByName(
        nodes.selectExpr("source", "source AS target", "0D AS share")
    )


def _explode_endpoints() -> Column:
    return F.explode(F.array("low_id", "high_id")).alias("node")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    labelled = lookup_join(df, lookup, column, "left")
    return labelled.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve each original node's final label, composing the mappings from the last (and smallest) to the first."""
    labels = merges[-1]
    for mapping in reversed(merges[:-1]):
        labels = materialize(_relabel(mapping, "label", labels))
    return labels


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and keeping duplicate edges."""
    left = F.coalesce("low_label", "low_id")
    right = F.coalesce("high_label", "high_id")
    cut_edges = with_endpoint_attribute(edges, labels, "label").filter(left != right)
    canonical_edges = cut_edges.withColumns(
        {"low_id": F.least(left, right), "high_id": F.greatest(left, right)}
    )
    return canonical_edges.select(*edges.columns)


def _with_overlap(edges: DataFrame) -> DataFrame:
    """Add ``overlap``, a proxy for the Jaccard similarity of the two endpoints' neighbourhoods.

    Counting shared MinHash values avoids enumerating pairs of neighbours.
    """
    seeds = [F.lit(seed) for seed in range(NEIGHBOURHOOD_HASHES)]
    min_hashes = (
        F.min(F.least(F.hash(seed, "low_id"), F.hash(seed, "high_id")))
        for seed in seeds
    )
    signatures = (
        edges.select("*", _explode_endpoints())
        .groupBy("node")
        .agg(F.array(*min_hashes).alias("hashes"))
    )
    overlap = F.size(F.array_intersect("low_hashes", "high_hashes")).alias("overlap")
    return with_endpoint_attribute(edges, materialize(signatures), "hashes").select(
        *edges.columns, overlap
    )


def _find_closest_neighbours(
    edges: DataFrame, clusters: DataFrame, min_attachment: float
) -> DataFrame:
    """Build a forest in which each mergeable cluster points to its closest eligible neighbour."""
    stats_expr = "struct(inside / volume AS cohesion, double(volume) AS volume, volume / size + 1 AS reach) AS traits"
    more_cohesive = F.greatest("low_traits", "high_traits")
    less_cohesive = F.least("low_traits", "high_traits")
    meets_min_attachment = (
        F.col("weight") / less_cohesive.volume
        >= min_attachment * more_cohesive.cohesion
    )
    within_hub_ratio = (more_cohesive.reach / less_cohesive.reach).between(
        1 / HUB_RATIO, HUB_RATIO
    )
    affinity = F.col("weight") / F.sqrt(more_cohesive.volume * less_cohesive.volume)
    # Edge ranking is symmetric, so the only cycles are two clusters that select each other. The lower id is the root.
    best_edges = (
        with_endpoint_attribute(
            edges, clusters.selectExpr("node", stats_expr), "traits"
        )
        .filter(meets_min_attachment & within_hub_ratio)
        .select(
            _explode_endpoints(),
            F.struct("overlap", affinity, "low_id", "high_id").alias("tie"),
        )
        .groupBy("node")
        .agg(F.max("tie").alias("tie"))
        .select("node", "tie.low_id", "tie.high_id")
    )
    is_one_sided = F.count("*").over(Window.partitionBy("low_id", "high_id")) == 1
    parent = F.when(F.col("node") == F.col("high_id"), F.col("low_id")).when(
        is_one_sided, F.col("high_id")
    )
    return best_edges.select("node", parent.alias("parent"))
