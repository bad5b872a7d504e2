"""Connected components of a graph of 64-bit ids.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), to rewrite edges until every component is a star rooted at its minimum node id. The iteration count
is logarithmic in the component size, so long chains are no harder than dense clusters. Before each
shuffle, every task contracts its local edges, like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import salted_join, with_group_aggregates
from reeltally.sources.scratch import checkpoint

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
BATCHES_PER_CHUNK = 200


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every id linked to another; ``component`` is the minimum reachable id.

    ``raw_edges`` has two id columns. Edge direction, duplicates and self-loops are ignored.
    """
    edges = _contract_edges(raw_edges.toDF("node", "parent"))
    for star_step in cycle((_large_star, _small_star)):
        if _is_star_forest(edges):
            break
        edges = _contract_edges(star_step(edges))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "component")


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size`` to ``(node, component)`` rows."""
    return with_group_aggregates(
        components, ["component"], F.count("*").alias("component_size")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract ``edges`` into distinct edges from higher to lower node ids, preserving connectivity."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoint_ids = np.concatenate(
                [column.to_numpy() for column in table.columns]
            )
            ids, endpoints = np.unique(endpoint_ids, return_inverse=True)
            endpoints = endpoints.reshape(2, -1)
            parents = np.arange(len(ids))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parents[parents] != parents).any():
                    parents = parents[parents]
                endpoints = parents[endpoints]
            is_leaf = ids[parents] != ids
            yield pa.record_batch(
                {"node": ids[is_leaf], "parent": ids[parents[is_leaf]]}
            )

    return checkpoint(
        edges.hint("rebalance")
        .mapInArrow(contract_partition, "node bigint, parent bigint")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect every edge to its parent's minimum parent, if there is one."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other parents to its minimum parent."""
    joined = with_group_aggregates(edges, ["node"], F.min("parent").alias("least"))
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return node_stats.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
