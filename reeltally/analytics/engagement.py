"""Find highly engaged users and movies by computing the k-core of the bipartite user-movie graph."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import COUNT_THRESHOLD
from reeltally.operators.skew import HotKeys
from reeltally.operators.totals import audiences
from reeltally.sources.scratch import frees_its_stages, release, stage

# Nodes at most DEGREE_MARGIN above the degree threshold are pruning candidates. They are hashed into blocks of about
# LINKS_PER_BLOCK edges, unless so many blocks are needed that removal cascades would rarely stay within one.
# These settings do not affect the result.
DEGREE_MARGIN = 30
LINKS_PER_BLOCK = 500_000
MAX_BLOCKS = 4
# Size, in 64-bit words, of the broadcast bitmap used to prefilter edges in each iteration.
FILTER_WORDS = 2**18

_NODE_KEY_COLUMNS = ["is_user", "member_id"]


@frees_its_stages
def engaged_core(reviews: DataFrame, count_above: int = COUNT_THRESHOLD) -> DataFrame:
    """Find the largest subgraph of users and movies in which every node has over ``count_above`` neighbors.

    Returns ``(kind, member_id, partner_count, core_partner_count)``. Low-degree nodes are pruned until none remain.
    Each iteration shuffles only the edges of the pruned nodes and decrements their neighbors' degrees.
    When there are few pruning candidates, each block first prunes its own nodes to convergence.
    """
    edges = stage(audiences(reviews))
    nodes = all_nodes = stage(_compute_node_degrees(edges))
    hot_keys = {
        name: HotKeys(_filter_by_node_type(all_nodes, name), [name], "partners")
        for name in ("user_id", "movie_id")
    }
    for iteration in count():
        candidates = nodes.filter(F.col("partners") <= count_above + DEGREE_MARGIN)
        min_degree, n_edges = candidates.agg(
            F.min("partners"), F.sum("partners")
        ).first()
        if min_degree is None or min_degree > count_above:
            break
        pruned = nodes.filter(F.col("partners") <= count_above).select(
            *_NODE_KEY_COLUMNS
        )
        if (n_blocks := n_edges // LINKS_PER_BLOCK + 1) <= MAX_BLOCKS:
            neighbors = nodes.selectExpr(
                "NOT is_user AS is_user", "member_id AS partner_id"
            )
            # Avoid a semi join: Spark would push it down to the scan and shuffle all edges.
            active_edges = _get_incident_edges(edges, candidates, hot_keys).join(
                neighbors, neighbors.columns
            )
            block = F.pmod(
                F.xxhash64(*_NODE_KEY_COLUMNS, F.lit(iteration)), F.lit(n_blocks)
            )
            pruned = stage(
                pruned.union(
                    _find_prunable_nodes(
                        active_edges.withColumn("block", block), count_above
                    )
                ).distinct()
            )
        to_release = [pruned] if nodes is all_nodes else [pruned, nodes]
        nodes = stage(
            _remove_nodes(nodes, pruned, _get_incident_edges(edges, pruned, hot_keys))
        )
        release(*to_release)
    return all_nodes.join(
        nodes.withColumnRenamed("partners", "core_partner_count"), _NODE_KEY_COLUMNS
    ).selectExpr(
        "if(is_user, 'user', 'movie') AS kind",
        "member_id",
        "partners AS partner_count",
        "core_partner_count",
    )


def _compute_node_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, true, user_id, false, movie_id) AS (is_user, member_id)"
    )
    return endpoints.groupBy(*_NODE_KEY_COLUMNS).agg(F.count("*").alias("partners"))


def _filter_by_node_type(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.filter(F.col("is_user") == (name == "user_id")).withColumnRenamed(
        "member_id", name
    )


def _get_incident_edges(
    edges: DataFrame, nodes: DataFrame, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Return ``(is_user, member_id, partner_id)`` for edges incident to ``nodes``. Most others are not shuffled."""

    def get_edges_by_type(name: str, neighbor_col: str) -> DataFrame:
        ids = _filter_by_node_type(nodes, name).select(name)
        word_index = F.pmod(F.shiftright(F.xxhash64(name), 6), F.lit(FILTER_WORDS))
        bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({name}) & 63))")
        bitmap = ids.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        candidates = edges.withColumn("word", word_index).join(
            F.broadcast(bitmap), "word"
        )
        candidates = candidates.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(
            *edges.columns
        )
        return (
            hot_keys[name]
            .attach(candidates, ids)
            .select(F.lit(name == "user_id"), name, neighbor_col)
        )

    return (
        get_edges_by_type("user_id", "movie_id")
        .union(get_edges_by_type("movie_id", "user_id"))
        .toDF(*_NODE_KEY_COLUMNS, "partner_id")
    )


def _remove_nodes(
    nodes: DataFrame, pruned_nodes: DataFrame, pruned_edges: DataFrame
) -> DataFrame:
    """Remove ``pruned_nodes`` from ``nodes`` and decrement each neighbor's degree once per edge in ``pruned_edges``."""
    return (
        nodes.selectExpr(*_NODE_KEY_COLUMNS, "partners", "1 AS present")
        .union(pruned_nodes.selectExpr(*_NODE_KEY_COLUMNS, "0", "-1"))
        .union(pruned_edges.selectExpr("NOT is_user", "partner_id", "-1", "0"))
        .groupBy(*_NODE_KEY_COLUMNS)
        .agg(F.sum("partners").alias("partners"), F.sum("present").alias("present"))
        .filter("present > 0")
        .drop("present")
    )


def _find_prunable_nodes(edges: DataFrame, count_above: int) -> DataFrame:
    """Find nodes prunable even if all neighbors outside their block remain. Each block holds all its nodes' edges."""

    # This function is nested so it is pickled by value and executors do not need this package installed.
    def prune_block(block: pa.Table) -> pa.Table:
        is_user = block["is_user"].to_numpy()
        ids, codes = np.unique(
            np.stack((block["member_id"], block["partner_id"])), return_inverse=True
        )
        nodes, neighbors = 2 * codes.reshape(2, -1) + np.stack((is_user, ~is_user))
        degrees = np.bincount(nodes, minlength=2 * len(ids))
        sort_order = np.argsort(neighbors)
        adjacency = nodes[sort_order]
        offsets = np.searchsorted(neighbors[sort_order], np.arange(len(degrees) + 1))
        pruned = np.flatnonzero((degrees > 0) & (degrees <= count_above)).tolist()
        for node in pruned:
            affected = adjacency[offsets[node] : offsets[node + 1]]
            degrees[affected] -= 1
            pruned.extend(affected[degrees[affected] == count_above].tolist())
        id_indices, node_types = np.divmod(np.array(pruned, np.int64), 2)
        return pa.table({"is_user": node_types == 1, "member_id": ids[id_indices]})

    return edges.groupBy("block").applyInArrow(
        prune_block, "is_user boolean, member_id bigint"
    )
