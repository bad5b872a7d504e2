"""Count keys across a corpus and score texts against a lookup table too large for worker memory.

Workers receive a bounded set of the most frequent keys, which covers most of any text. The remaining keys are
resolved with a join. The frequency cutoff affects performance but not results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import run_offsets
from reeltally.llm.kernels.texts import TextBlock
from reeltally.llm.support.blocks import text_blocks, valid_text
from reeltally.operators.skew import salted_join
from reeltally.sources.scratch import stage

# A task merges its buffered counts above this limit, and flushes them if more than half the limit remains.
HELD_COUNTS = 2_000_000

Counts = tuple[np.ndarray, np.ndarray]


def count_keys(
    docs: DataFrame, count_block: Callable[[TextBlock], Counts]
) -> DataFrame:
    """Return materialized ``(key, count)`` totals. ``count_block`` returns a block's 64-bit keys and their counts."""

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[Counts] = []
        for texts, _ in text_blocks(partition):
            buffer.append(count_block(texts))
            if sum(len(keys) for keys, _ in buffer) > HELD_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > HELD_COUNTS // 2:
                    yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), ["key", "count"])

    partial_counts = docs.select(valid_text()).mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    return stage(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def collect_most_frequent(counts: DataFrame, limit: int) -> tuple[pa.Table, bool]:
    """Return at most ``limit`` rows with the highest ``count``, and whether all rows were collected.

    The cutoff comes from a histogram of at most a thousand bins, which avoids sorting the table.
    """
    level = F.floor(F.log2("count") * 16).alias("level")
    remaining = limit
    min_level = 1024
    histogram = sorted(counts.groupBy(level).agg(F.count("*")).collect(), reverse=True)
    for bin_level, n_rows in histogram:
        remaining -= n_rows
        if remaining >= 0:
            min_level = bin_level
    return counts.filter(level >= min_level).toArrow(), remaining >= 0


def resolve_pending_keys(
    scored: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Complete partial scores by joining on the ``pending`` keys that workers could not resolve locally.

    ``lookup_fn`` receives those keys, including duplicates, and returns at most one row per ``key``. Its other
    columns are summed into the columns with the same names, once per occurrence of the key in ``pending``.
    """
    staged = stage(scored.withColumn("_row", F.monotonically_increasing_id()))
    pending_keys = staged.select("_row", F.explode("pending").alias("key"))
    if pending_keys.isEmpty():
        return staged.drop("_row", "pending")
    lookup_table = lookup_fn(pending_keys.select("key"))
    value_cols = lookup_table.drop("key").columns
    sums = (
        salted_join(pending_keys, lookup_table, ["key"])
        .groupBy("_row")
        .agg(F.struct(*(F.sum(c).alias(c) for c in value_cols)))
    )
    joined = staged.drop("pending").join(sums.toDF("_row", "_sums"), "_row", "left")
    return joined.withColumns(
        {c: F.col(c) + F.zeroifnull(F.col("_sums")[c]) for c in value_cols}
    ).drop("_row", "_sums")


def _merge_counts(partial_counts: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    return keys[order[group_starts]].view(np.int64), np.add.reduceat(
        counts[order], group_starts
    )
