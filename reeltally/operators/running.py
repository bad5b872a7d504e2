"""Cumulative sums per key, including skewed keys with too many rows to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.operators.skew import HotKeys
from reeltally.sources.scratch import stage


def with_prior_sums(
    df: DataFrame, hot_keys: HotKeys, order_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum for each of ``sums``, over rows with the same key and a strictly smaller ``order_col``.

    The key columns come from ``hot_keys``. ``order_col`` must not be null. The sum is 0 if there are no prior rows.
    """
    if not hot_keys:
        return _prior_sums_by_window(df, hot_keys.keys, order_col, sums)
    regular_df, skewed_df = hot_keys.split(df)
    return _prior_sums_by_window(
        regular_df, hot_keys.keys, order_col, sums
    ).unionByName(_prior_sums_by_range(skewed_df, hot_keys.keys, order_col, sums))


def _sum_before(value: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _prior_sums_by_window(
    df: DataFrame, keys: list[str], order_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Compute prior sums with one window partition per key. Ties are forward-filled from the first tied row."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    is_first_in_tie = ~F.lag(order_col).over(window).eqNullSafe(F.col(order_col))
    first_row_sums = {
        name: F.when(is_first_in_tie, _sum_before(value, window))
        for name, value in sums.items()
    }
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(window) for name in sums
    }
    return df.withColumns(first_row_sums).withColumns(forward_filled)


def _prior_sums_by_range(
    df: DataFrame, keys: list[str], order_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Range-partition the subtotals per key and order value, sum within each partition, and add earlier totals."""
    subtotals = df.groupBy(*keys, order_col).agg(
        F.count("*").alias("_rows"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    subtotals = stage(
        subtotals.repartitionByRange(*keys, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    range_totals = subtotals.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    offset_struct = F.struct(
        *(_sum_before(name, offset_window).alias(name) for name in sums)
    )
    range_offsets = range_totals.select(
        *keys, "_range", offset_struct.alias("_carried")
    )

    local_window = Window.partitionBy(*keys, "_range").orderBy(order_col)
    prior_sums = subtotals.join(range_offsets, [*keys, "_range"]).select(
        *keys,
        order_col,
        *(
            (F.col("_carried")[name] + _sum_before(name, local_window)).alias(name)
            for name in sums
        ),
    )
    return HotKeys(subtotals, [*keys, order_col], weight="_rows").join(df, prior_sums)
