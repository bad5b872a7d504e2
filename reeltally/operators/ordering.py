"""Global sorting, row numbering and top-N selection without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.sources.scratch import checkpoint


def _sort_ascending(rows: DataFrame, sort_column: str) -> DataFrame:
    tiebreakers = (
        ["movie_id"]
        if "movie_id" in rows.columns
        else [name for name in rows.columns if name != sort_column]
    )
    return rows.orderBy(sort_column, *tiebreakers)


def sort_by_count(rows: DataFrame) -> DataFrame:
    """Sort by ascending review count. Break ties by ``movie_id`` if present, else by the other columns in order."""
    return _sort_ascending(rows, "review_count")


def sort_by_rating(rows: DataFrame) -> DataFrame:
    """Sort by ascending mean rating. Break ties by ``movie_id`` if present, else by the other columns in order."""
    return _sort_ascending(rows, "avg_rating")


def with_row_numbers(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based row number, ``place``, to the result of an ``orderBy``, preserving its order.

    An unpartitioned ``row_number`` would run in one task. Instead, each range partition numbers its own
    rows, and only per-partition statistics are collected to compute offsets. Range bounds come from a
    random sample, so the rows are checkpointed first: a recomputed partition might contain different rows.
    """
    numbered = checkpoint(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        numbered.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += n_rows
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return numbered.select(
        *sorted_df.columns, (F.col("_serial") + offset).alias("place")
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    For limits up to 1,000, Spark applies the group limit within each task before shuffling, so even a
    skewed group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)
