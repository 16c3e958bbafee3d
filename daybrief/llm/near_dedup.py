"""Near-duplicate detection using min-max hash LSH, exact Jaccard verification and connected components.

Identical shingle sets collapse into one *node*. The smallest node in an LSH bucket is its *pivot*, and buckets with
the same pivot merge into one candidate group (the ``cell`` column), so a set is shuffled once per group rather than
once per band or pair. Instead of all similar pairs, a group emits one edge for each node it connects to another.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.batches import (
    from_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from daybrief.llm.columns import select_hashed_texts
from daybrief.llm.minmax_hash import (
    required_band_count,
    compute_band_keys,
    compute_shingle_sets,
)
from daybrief.llm.screening import apply_dedup_decisions, with_bloom_filter_flag
from daybrief.operators.graph import find_connected_components
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MISS_RATE = 1e-6

# Large candidate groups are split into blocks of about this many nodes. A node counts once per 1,000 shingles,
# rounded up.
BLOCK_NODES = 1000
_WEIGHT_EXPR = "ceil(n_shingles / 1000) AS weight"


def group_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Two rows share an edge if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and that row is ``kept``. Every edge is verified
    on the full sets. The false negative rate is ``miss_rate`` at the threshold and far lower for more similar pairs.
    Buckets are never truncated: ``block_nodes`` bounds per-task memory and does not affect the result.

    A text that is null or has no words has no shingles and forms its own group. Rows are matched by text only, even
    when ids repeat. Null ids rank last, and tied rows are all marked ``kept``. Empty input returns no rows; other
    columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = select_hashed_texts(documents)
    bucketed = materialize(
        _compute_lsh_buckets(
            texts, width, required_band_count(percent / 100, miss_rate)
        )
    )
    non_empty = bucketed.where("n_shingles > 0")
    nodes = _build_nodes(non_empty)
    candidates = _build_candidate_groups(nodes)
    edges = _find_similarity_edges(
        candidates,
        _compute_candidate_shingles(texts, nodes, candidates, width),
        percent,
        block_nodes,
    )

    components = materialize(
        nodes.select("node", "fingerprint", "doc_id").join(
            find_connected_components(edges), "node"
        )
    )
    min_ids = components.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    connected = lookup_join(components.select("fingerprint", "label"), min_ids, "label")
    groups = nodes.join(connected, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(smallest, doc_id) component_id"
    )
    empty_docs = (
        bucketed.where("n_shingles = 0")
        .drop("buckets")
        .withColumn("component_id", F.col("doc_id"))
    )
    assignments = lookup_join(
        non_empty.drop("buckets"), groups, "fingerprint"
    ).unionByName(empty_docs)
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from ``group_near_duplicates``. Rows with no words are all kept."""
    return apply_dedup_decisions(
        documents,
        group_near_duplicates(documents, percent, width).where("n_shingles > 0"),
    )


def _compute_lsh_buckets(texts: DataFrame, width: int, n_bands: int) -> DataFrame:
    def hash_batch(batch: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(batch, width)
        sizes = np.diff(offsets)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        keys = compute_band_keys(shingles, offsets[:-1][sizes > 0], n_bands)
        return [
            sizes,
            pa.array(fingerprints, pa.binary()),
            to_list_array(keys.ravel(), lengths_to_offsets((sizes > 0) * n_bands)),
        ]

    return map_texts(
        texts, hash_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    )


def _build_nodes(bucketed: DataFrame) -> DataFrame:
    """Keep the first row of each distinct shingle set and assign it a ``node`` id, materialized to keep it stable."""
    first_row = F.min(
        F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            "text_hash",
            "n_shingles",
            "buckets",
        )
    )
    deduplicated = (
        bucketed.groupBy("fingerprint")
        .agg(first_row.alias("first"))
        .select("fingerprint", "first.*")
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``cell``, ``node`` and ``weight`` for all nodes that share an LSH bucket with another node."""
    node_buckets = nodes.selectExpr("node", _WEIGHT_EXPR, "explode(buckets) AS bucket")
    bucket_bounds = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.max("node").alias("last")
    )
    shared_buckets = materialize(bucket_bounds.where("cell < last").drop("last"))
    prefiltered = with_bloom_filter_flag(
        node_buckets, shared_buckets.select("bucket")
    ).where("passes")
    return materialize(
        lookup_join(prefiltered, shared_buckets, "bucket")
        .select("cell", "node", "weight")
        .distinct()
    )


def _compute_candidate_shingles(
    texts: DataFrame, nodes: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for every ``node`` that belongs to a candidate group."""

    def shingle_batch(batch: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(batch, width)
        return [to_list_array(shingles.view(np.int64), offsets)]

    join_key = F.struct("doc_id", "text_hash").alias("identity")
    candidate_nodes = nodes.select("node", "doc_id", "text_hash").join(
        candidates, "node", "left_semi"
    )
    prefiltered = (
        with_bloom_filter_flag(texts, candidate_nodes.drop("node"))
        .where("passes")
        .select(join_key, "text")
    )
    candidate_texts = prefiltered.dropDuplicates(["identity"]).join(
        candidate_nodes.select(join_key, "node"), "identity"
    )
    return materialize(
        map_texts(
            candidate_texts.select("node", "text"),
            shingle_batch,
            "shingles array<long>",
        )
    )


def _find_similarity_edges(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int, block_nodes: int
) -> DataFrame:
    """Return enough verified edges to connect all similar nodes within each candidate group.

    The first pass processes each block together with its pivot. Nodes connected to the pivot are marked ``settled``
    and need not be compared with each other, so a very large group of near duplicates takes linear time. The second
    pass compares the remaining nodes against every block in their group.
    """

    def verify_tile(table: pa.Table) -> pa.Table:
        return _find_tile_components(table, percent)

    def find_tile_edges(tile_assignments: DataFrame) -> DataFrame:
        with_shingles = tile_assignments.select(
            "cell", "node", "settled", "tiles"
        ).join(shingle_sets, "node")
        grouped = (
            with_shingles.withColumn("tile", F.explode("tiles"))
            .drop("tiles")
            .groupBy("cell", "tile")
        )
        return materialize(
            grouped.applyInArrow(verify_tile, "cell long, node long, root long")
        )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_nodes
        )

    large_group_sizes = materialize(
        candidates.groupBy("cell")
        .agg(count_blocks(F.lit(True)).alias("blocks"))
        .where("blocks > 1")
    )
    with_blocks = lookup_join(candidates, large_group_sizes, "cell", "left").fillna(
        {"blocks": 1}
    )
    initial_tiles = F.expr(
        "if(node = cell, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    edges = find_tile_edges(
        with_blocks.withColumns(
            {"settled": F.expr("node = cell"), "tiles": initial_tiles}
        )
    )
    if not large_group_sizes.isEmpty():
        large_groups = with_blocks.where("blocks > 1").join(
            edges, ["cell", "node"], "left"
        )
        large_groups = materialize(
            large_groups.selectExpr(
                "cell", "node", "weight", "nvl(root, node) = cell AS settled"
            )
        )
        block_counts = large_groups.groupBy("cell").agg(
            count_blocks(~F.col("settled")).alias("loose"),
            count_blocks(F.col("settled")).alias("firm"),
        )
        block_expr = "if(settled, loose + pmod(xxhash64(node), firm), pmod(xxhash64(node), loose))"
        paired_blocks_expr = "sequence(0, loose + if(settled, 0, firm) - 1)"
        tiles_expr = f"transform({paired_blocks_expr}, other -> least(block, other) * (loose + firm) + greatest(block, other))"
        second_pass = lookup_join(
            large_groups, block_counts.where("loose > 0"), "cell"
        ).withColumn("block", F.expr(block_expr))
        edges = edges.union(
            find_tile_edges(second_pass.withColumn("tiles", F.expr(tiles_expr)))
        )
    return edges.selectExpr(
        "least(node, root) AS low_id", "greatest(node, root) AS high_id"
    )


def _find_tile_components(tile: pa.Table, percent: int) -> pa.Table:
    """Link each node in a tile to its component's ``root``, using a traversal that only compares against unvisited nodes."""
    pivot = tile["cell"][0].as_py()
    nodes = tile["node"].to_numpy()
    settled = tile["settled"].to_numpy()
    shingles, offsets = from_list_array(tile["shingles"].combine_chunks())
    sizes, (codes, unique_shingles) = np.diff(offsets), pd.factorize(shingles)
    # Prune sets with too many unshared shingles to reach the similarity threshold.
    can_match = (
        100 * np.add.reduceat(np.bincount(codes)[codes] > 1, offsets[:-1])
        >= percent * sizes
    )
    unvisited = np.flatnonzero(can_match & ~settled)
    frontier = list(np.flatnonzero(can_match & settled))
    unvisited_codes = codes[concat_ranges(offsets[unvisited], sizes[unvisited])]
    roots = nodes.copy()
    root = pivot
    in_current = np.zeros(len(unique_shingles), np.int32)
    while len(unvisited):
        if not frontier:
            seed = unvisited[0]
            frontier = [seed]
            root = nodes[seed]
            unvisited = unvisited[1:]
            unvisited_codes = unvisited_codes[sizes[seed] :]
            continue
        current = frontier.pop()
        current_codes = codes[offsets[current] : offsets[current + 1]]
        in_current[current_codes] = 1
        overlap = np.add.reduceat(
            in_current[unvisited_codes],
            lengths_to_offsets(sizes[unvisited])[:-1],
            dtype=np.int32,
        ).astype(np.int64)
        in_current[current_codes] = 0
        is_similar = 100 * overlap >= percent * (
            sizes[current] + sizes[unvisited] - overlap
        )
        if is_similar.any():
            roots[unvisited[is_similar]] = root
            frontier.extend(unvisited[is_similar])
            unvisited, unvisited_codes = (
                unvisited[~is_similar],
                unvisited_codes[np.repeat(~is_similar, sizes[unvisited])],
            )
    non_root = roots != nodes
    return pa.table(
        {
            "cell": np.full(non_root.sum(), pivot, np.int64),
            "node": nodes[non_root],
            "root": roots[non_root],
        }
    )
