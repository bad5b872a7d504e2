"""Stratified sampling of labelled texts for classifier training, with a guaranteed size limit."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.support.blocks import ROW_BYTES

MAX_LABELS = 1000
BINS_PER_HALVING = 32


def lot(*keys: str | Column) -> Column:
    """Hash ``keys`` to a sampling bucket. Each bucket is about 2% smaller than the last, giving at most 2,000."""
    uniform_hash = (F.shiftrightunsigned(F.xxhash64(*keys), 2) + 1) / 2.0**62
    return F.floor(-F.log2(uniform_hash) * BINS_PER_HALVING).alias("lot")


def text_cost() -> Column:
    """Return the number of bytes a row counts against the sample budget."""
    return (F.zeroifnull(F.octet_length("text")) + ROW_BYTES).alias("cost")


def bounded_sample(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample ``df`` with a total ``cost`` of at most ``sample_bytes``, splitting the budget equally across labels.

    ``df`` must have ``label``, ``lot`` (sampling bucket) and ``cost`` columns. Buckets are measured first and then
    selected whole, smallest first, so the limit holds at any scale. Adds ``weight``, the number of rows with the
    same label that each sampled row represents.
    """
    df = df.filter(F.col("label").isNotNull())
    bucket_stats = df.groupBy("label", "lot").agg(
        F.sum("cost").alias("cost"), F.count("*").alias("rows")
    )
    by_label = bucket_stats.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("lot", "cost", "rows")), asc=False)
    )
    labels = by_label.take(MAX_LABELS + 1)
    if len(labels) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    bucket_weights = []
    for label, buckets in labels:
        selected, totals = [], Counter()
        for bucket, cost, count in buckets:
            totals["all"] += count
            if totals["cost"] + cost <= sample_bytes // len(labels):
                selected.append(bucket)
                totals.update(cost=cost, rows=count)
        bucket_weights += [
            {"label": label, "lot": bucket, "weight": totals["all"] / totals["rows"]}
            for bucket in selected
        ]
    if not bucket_weights:
        return df.limit(0).withColumn("weight", F.lit(1.0)).drop("lot", "cost")
    weight_lookup = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(bucket_weights)
    )
    return df.join(F.broadcast(weight_lookup), ["label", "lot"]).drop("lot", "cost")


def collect_distinct(sample: DataFrame) -> pa.RecordBatch:
    """Collect the distinct rows of a bounded text sample, in an order independent of the query plan."""
    table = (
        sample.drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by([("text", "ascending"), ("label", "ascending")])
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
