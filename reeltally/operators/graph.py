"""Alternating updates on the bipartite graph of movies and the users who reviewed them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import HotKeys
from reeltally.sources.scratch import session_setting, stage, stage_compact

# Maximum number of iterations to recompute after an executor is lost.
CHECKPOINT_INTERVAL = 5

# Session config for the maximum edges per block. A task holds a block's movie and user values in memory, not its edges.
BLOCK_EDGES_SETTING = "spark.reeltally.blockEdges"
BLOCK_EDGES = 10_000_000

_ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


class ReviewGraph:
    """Bipartite graph of ``(user_id, movie_id, ...)`` edges for message passing between movies and users.

    Edges are hash-partitioned by user into one block per core, or more if the blocks would be too large. Each
    iteration sends a movie's values once to every block that references it and gets one partial aggregate back.
    User values stay local to their block. Only hot users span all blocks; they are few, so their values are broadcast.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        self.edges = stage_compact(edges)
        max_block_edges = int(spark.conf.get(BLOCK_EDGES_SETTING, str(BLOCK_EDGES)))
        self._blocks = max(
            spark.sparkContext.defaultParallelism,
            self.edges.count() // max_block_edges + 1,
        )
        hot_users = HotKeys(self.edges, ["user_id"])
        # Filter null keys up front. Otherwise each join adds its own filter, which prevents shuffle reuse.
        regular_edges, hot_edges = hot_users.split(
            self.edges.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
        )
        regular_edges = self._with_block(regular_edges, "user_id")
        hot_edges = self._with_block(hot_edges, "movie_id")
        self._ordinary, self._hot = self._to_blocks(regular_edges), (
            self._to_blocks(hot_edges) if hot_users else None
        )
        self._routes = stage(
            regular_edges.union(hot_edges)
            .groupBy("movie_id", F.expr("int(_block DIV 64) AS _word"))
            .agg(F.expr("bit_or(shiftleft(1L, _block % 64)) AS _bits"))
        )

    def to_users(self, movie_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join the edges with ``movie_values`` and aggregate by user."""
        edges = self._ordinary if self._hot is None else self._ordinary.union(self._hot)
        return (
            _join_in_blocks(edges, self._routed(movie_values), "movie_id")
            .groupBy("user_id")
            .agg(*aggregates)
        )

    def iterate(
        self,
        movie_values: DataFrame,
        user_step: Sequence[Column],
        movie_step: Sequence[Column],
        times: int,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the movie values after ``times`` iterations of ``user_step``, ``movie_step`` and ``finish``."""
        with session_setting(
            self.edges.sparkSession, _ALL_JOIN_KEYS_SETTING, "false"
        ), self._blocks_kept():
            for iteration in range(times):
                # Truncate the lineage: hot users read the movie values again, which doubles the plan every iteration.
                if iteration and (
                    self._hot is not None or iteration % CHECKPOINT_INTERVAL == 0
                ):
                    movie_values = stage(movie_values)
                movie_values = finish(
                    self._with_user_values(movie_values, user_step)
                    .groupBy("movie_id")
                    .agg(*movie_step)
                )
            return stage(movie_values)

    @contextmanager
    def _blocks_kept(self) -> Iterator[None]:
        """Persist the blocks to executor disk if every iteration is staged, to avoid reshuffling them each time."""
        if self._hot is None:
            yield
            return
        try:
            # Spark only knows the partitioning of a persisted DataFrame once it is materialized.
            self._ordinary.persist(StorageLevel.DISK_ONLY).count()
            yield
        finally:
            self._ordinary.unpersist()

    def _with_user_values(
        self, movie_values: DataFrame, user_step: Sequence[Column]
    ) -> DataFrame:
        """Compute the ``user_step`` aggregates per user and join them back onto the edges."""
        routed = self._routed(movie_values)
        user_values = (
            _join_in_blocks(self._ordinary, routed, "movie_id")
            .groupBy("_block", "user_id")
            .agg(*user_step)
        )
        joined = _join_in_blocks(self._ordinary, user_values, "user_id")
        if self._hot is None:
            return joined
        hot_user_values = (
            _join_in_blocks(self._hot, routed, "movie_id")
            .groupBy("user_id")
            .agg(*user_step)
        )
        return joined.unionByName(
            self._hot.join(F.broadcast(hot_user_values), "user_id")
        )

    def _routed(self, movie_values: DataFrame) -> DataFrame:
        """Replicate each movie's values to every block that has an edge to that movie."""
        replicas = movie_values.join(self._routes.hint("merge"), "movie_id").withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.lit(min(self._blocks, 64) - 1)))
        )
        routed = replicas.filter("getbit(_bits, _bit) = 1")
        return self._to_blocks(
            routed.select(*movie_values.columns, F.expr("64 * _word + _bit AS _block"))
        )

    def _with_block(self, edges: DataFrame, partition_key: str) -> DataFrame:
        return edges.withColumn(
            "_block", F.pmod(F.xxhash64(partition_key), F.lit(self._blocks)).cast("int")
        )

    def _to_blocks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._blocks, "_block")


def _join_in_blocks(edges: DataFrame, values: DataFrame, join_key: str) -> DataFrame:
    """Hash-join within blocks to avoid sorting the edges every iteration. A block has no more values than edges."""
    return edges.join(values.hint("shuffle_hash"), ["_block", join_key])
