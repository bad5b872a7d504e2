"""Test text blocks, counting, sampling and shuffle exchanges with limits low enough to be reached."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reeltally.llm.support import blocks, counts, sampling, shards
from reeltally.llm.support.identity import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_docs,
    take_doc_keys,
)
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents


def test_blocks_respect_size_limit_and_isolate_oversized_text():
    texts = pa.array(["a" * 100, None, "b" * 5000, "", "c", "d", "e"])
    assert [
        (row_slice.start, row_slice.stop)
        for row_slice in blocks.block_slices(texts, 800)
    ] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_oversized_and_invalid_utf8_texts_reach_kernel_untruncated(spark):
    docs_df = spark.range(3).selectExpr(
        "id", "array(NULL, repeat('x', 7000000), string(X'FF'))[id] AS text"
    )
    metrics_df = blocks.with_text_metrics(
        docs_df, lambda texts: {"size": np.diff(texts.offsets)}, "size bigint"
    )
    assert_rows(metrics_df.drop("text"), [(0, 0), (1, 7_000_000), (2, 3)])


def test_doc_keys_are_unique_for_a_million_texts_with_null_ids(spark):
    docs_df = spark.range(1_000_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert (
        select_keyed_docs(docs_df).select(*DOC_KEY_COLUMNS).distinct().count()
        == 1_000_000
    )


def test_counts_are_exact_when_partial_counts_are_flushed_early(cramped, monkeypatch):
    monkeypatch.setattr(counts, "HELD_COUNTS", 30)
    cramped.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    result_df = counts.count_keys(
        documents(cramped, EDGE_CASE_DOCS),
        lambda texts: np.unique_counts(texts.data.astype(np.int64)),
    )
    assert_rows(
        result_df,
        Counter(
            byte for _, text in EDGE_CASE_DOCS for byte in (text or "").encode()
        ).items(),
    )


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(2, [100]), (4, [10, 10, 10, 100]), (5, [1, 10, 10, 10, 100])],
)
def test_collect_most_frequent_respects_limit(spark, limit, expected):
    top_counts, is_complete = counts.collect_most_frequent(
        spark.createDataFrame(pa.table({"count": [1, 10, 10, 10, 100]})), limit
    )
    assert (sorted(top_counts["count"].to_pylist()), is_complete) == (
        expected,
        limit == 5,
    )


def test_bounded_sample_respects_budget_and_retains_rare_labels(spark):
    label_col = (
        F.when(F.col("id") < 20, "rare").when(F.col("id") > 30, "common").alias("label")
    )
    labeled_df = spark.range(100_000).select(
        label_col, sampling.lot("id"), F.lit(10).alias("cost")
    )
    sample_stats_df = (
        sampling.bounded_sample(labeled_df, 4000)
        .groupBy("label")
        .agg(F.count("*"), F.round(F.sum("weight")))
    )
    (_, common_count, common_weight), rare_stats = sorted(sample_stats_df.collect())
    assert (
        190 <= common_count <= 200
        and common_weight == 99_969
        and rare_stats == ("rare", 20, 20)
    )


def test_hot_key_in_every_block_does_not_cause_shard_skew(cramped, monkeypatch):
    monkeypatch.setattr(shards, "FANOUT", 5)
    cramped.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    exchange = shards.Exchange(
        DOC_KEY_SCHEMA,
        lambda _, rows: {
            **take_doc_keys(rows, np.arange(1)),
            "route": np.full(1, 77, np.uint64),
        },
        lambda entries: {
            "route": shards.reroute_entries(entries, np.arange(len(entries)) > 0)
        },
        lambda entries: {"entries": np.array([len(entries)])},
        "entries bigint",
    )
    shard_sizes_df = exchange.run(
        select_keyed_docs(cramped.range(1000).selectExpr("id AS doc_id", "'' AS text")),
        125,
    )
    total_entries, max_shard_size = shard_sizes_df.agg(
        F.sum("entries"), F.max("entries")
    ).first()
    assert total_entries == 1000 and max_shard_size < 80
