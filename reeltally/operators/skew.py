"""Skew-aware joins for data where one movie, account or title has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.scratch import checkpoint

# Session config: a key with more rows than this is hot and is salted into buckets of about this size.
HOT_KEY_ROWS_SETTING = "spark.reeltally.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Session config: maximum number of keys to broadcast. With a few numeric columns per key, this is about 10 MB.
BROADCAST_KEYS_SETTING = "spark.reeltally.broadcastKeys"
BROADCAST_KEYS = 250_000

# The hot key list is broadcast, so it is capped at this many of the most frequent keys. Any other key is
# joined without salting and holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# Target rows per task when rows fan out after the shuffle, so that shuffle size underestimates the work.
ROWS_PER_TASK = 500_000


class HotKeys:
    """Detect, in one aggregation pass, the values of ``keys`` that have too many ``rows`` for a single task.

    An instance can be reused for any DataFrame with the same key columns. It only affects partitioning, never
    join results. If ``rows`` is pre-aggregated, ``weight`` names the column with the row counts.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], weight: str | None = None):
        spark = rows.sparkSession
        rows_per_bucket = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
        self.keys = list(keys)
        # Store key hashes so that the size of the list does not depend on key width.
        self._hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )

        # One row per hot key, plus one row with a null hash that counts all other keys.
        key_stats = (
            rows.groupBy(self._hash.alias("_hash"))
            .agg(
                F.ceil(
                    (F.sum(weight) if weight else F.count("*")) / rows_per_bucket
                ).alias("_parts")
            )
            .groupBy(
                F.when(F.col("_parts") > 1, F.col("_hash")).alias("_hash"), "_parts"
            )
            .count()
            .orderBy(F.col("_hash").isNotNull(), F.desc("_parts"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        hot_keys = key_stats.drop_null().drop_columns("count")
        self._hot = (
            F.broadcast(checkpoint(spark.createDataFrame(hot_keys)))
            if len(hot_keys)
            else None
        )
        self.few_keys = len(key_stats) < MAX_HOT_KEYS and sum(
            key_stats["count"].to_pylist()
        ) <= _get_broadcast_threshold(spark)

    def __bool__(self) -> bool:
        return self._hot is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        if not self:
            return rows, rows.limit(0)
        return self._look_up(rows, "left_anti"), self._look_up(rows, "left_semi")

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run ``rows.join(table, keys, how)`` with hot keys salted. ``table`` should have few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat unmatched rows of the copied side"
            )
        return self.deal(rows).join(self.copy(table), self.part_keys, how).drop("_part")

    def attach(
        self, rows: DataFrame, summary: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a numeric ``summary`` that has at most one row for each key this instance counted.

        Its size is known in advance, so with few enough keys it is broadcast to avoid shuffling ``rows``.
        """
        if self.few_keys:
            return rows.join(F.broadcast(summary), self.keys, how)
        return self.join(rows, summary, how)

    @property
    def part_keys(self) -> list[str]:
        """The join keys for the outputs of ``deal`` and ``copy``, including the salt column if there is one."""
        return [*self.keys, "_part"] if self else self.keys

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Hashing the partition id spreads even exact duplicates and, unlike ``rand``, is stable across task retries.
        """
        return self._with_part(
            rows, F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), _parts())
        )

    def deal_by(self, rows: DataFrame, column: str) -> DataFrame:
        """Salt like ``deal``, but keep rows with the same key and ``column`` value in the same bucket."""
        return self._with_part(rows, F.pmod(F.xxhash64(column), _parts()))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_part(table, F.explode(F.sequence(F.lit(0), _parts() - 1)))

    def _with_part(self, rows: DataFrame, part: Column) -> DataFrame:
        if not self:
            return rows
        return self._look_up(rows, "left").select(*rows.columns, part.alias("_part"))

    def _look_up(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._hot, self._hash == F.col("_hash"), how)


def _parts() -> Column:
    return F.coalesce("_parts", F.lit(1))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_KEYS_SETTING, str(BROADCAST_KEYS)))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if within the threshold. Assumes only a few numeric columns."""
    return (
        F.broadcast(rows)
        if rows.count() <= _get_broadcast_threshold(rows.sparkSession)
        else rows
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and join with salting. ``rows`` is read twice, so stage it if it is expensive to compute."""
    return HotKeys(rows, keys).join(rows, table, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count a narrow lookup ``table`` and broadcast-join it if it is small, otherwise use ``salted_join``."""
    if table.count() <= _get_broadcast_threshold(table.sparkSession):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def filter_by_keys(
    rows: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a semi or anti ``lookup_join`` on all columns of ``ids``, preserving column order."""
    return lookup_join(rows, ids, ids.columns, how).select(*rows.columns)


def estimate_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and return a partition count that uses all cores and bounds the rows per task."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // ROWS_PER_TASK + 1,
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add numeric per-group ``aggregates`` to each row, like a window but without shuffling a group to one task.

    The ``keys`` must be non-null numbers or dates.
    """
    return HotKeys(rows, keys).attach(rows, rows.groupBy(*keys).agg(*aggregates))
