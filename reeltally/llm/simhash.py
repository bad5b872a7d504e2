"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated, then bucketed by blocks of their bits: with ``d + 1`` blocks, two fingerprints within
Hamming distance ``d`` match on at least one. Oversized buckets are split again on the remaining bits. Each shard of
buckets searches its own index and emits a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from reeltally.llm.kernels.gray_index import GrayIndex
from reeltally.llm.kernels.texts import WHITE_SPACE, TextBlock
from reeltally.llm.support.blocks import Columns, with_text_metrics
from reeltally.llm.support.identity import (
    DOC_KEY_COLUMNS,
    select_keyed_docs,
    join_doc_results,
)
from reeltally.llm.support.shards import shard_count
from reeltally.operators.components import connected_components
from reeltally.operators.skew import HotKeys, salted_join, with_group_aggregates
from reeltally.sources.scratch import frees_its_stages, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
FINGERPRINTS_PER_SHARD = 20_000


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` whose set bits are those set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. A null text, or one without words, has fingerprint 0.
    """
    return with_text_metrics(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )


@frees_its_stages
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates; other columns are ignored.

    ``component_id`` is the smallest ``doc_id`` in the connected component, where edges link fingerprints within
    Hamming distance ``max_distance``. Null ids sort last. Empty and null texts are linked like any others, and empty
    input returns no rows.
    """
    fingerprinted, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    joined = salted_join(fingerprinted, representatives, ["fingerprint"])
    return joined.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, with all its columns.

    Ties between equal or null ids are broken by the smaller text hash.
    """
    joined, match_col = join_doc_results(
        docs, _select_representatives(docs, shingle_words, max_distance), distinct=True
    )
    return joined.filter(F.col(match_col).isNotNull()).drop(match_col)


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(fingerprint, other)`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as the graph of all pairs within Hamming distance ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def build_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
        codes = index.codes.view(np.int64)
        roots = codes[index.components(max_distance)]
        return pa.table(
            {"fingerprint": codes[codes != roots], "other": roots[codes != roots]}
        )

    bucketed = _assign_buckets(fingerprints.select("fingerprint"), max_distance + 1)
    n_shards = shard_count(
        fingerprints.sparkSession, bucketed.count(), FINGERPRINTS_PER_SHARD
    )
    sharded = bucketed.select(
        F.pmod(F.xxhash64("mask", "bits"), F.lit(n_shards)).alias("shard"),
        "fingerprint",
    )
    return sharded.groupBy("shard").applyInArrow(
        build_edges, "fingerprint bigint, other bigint"
    )


@frees_its_stages
def _select_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    _, representatives = _group_by_fingerprint(docs, shingle_words, max_distance)
    return representatives.filter(F.col("leads")).select(
        "leader.rank", "leader.variant", "leads"
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and a ``(fingerprint, leader, leads)`` lookup table.

    ``leader`` is the group's representative, the row with the smallest key. ``leads`` is true for its fingerprint.
    """
    fingerprinted = stage(
        with_fingerprints(select_keyed_docs(docs), shingle_words).drop("text")
    )
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    components = connected_components(fingerprint_links(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    linked = stage(distinct.join(components, "fingerprint"))
    representatives = with_group_aggregates(
        linked, ["component"], F.min("first").alias("leader")
    ).select("fingerprint", "leader")
    leader = F.coalesce("leader", "first")
    joined = distinct.join(representatives, "fingerprint", "left")
    return fingerprinted, joined.select(
        "fingerprint", leader.alias("leader"), (leader == F.col("first")).alias("leads")
    )


def _assign_buckets(fingerprints: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``(fingerprint, mask, bits)``. Fingerprints that differ in fewer than ``n_blocks`` bits share a bucket."""
    spark = fingerprints.sparkSession
    to_split, masks, finalized = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        mask_pairs = [
            (mask, extended_mask)
            for mask in masks
            for extended_mask in _extend_mask(mask, n_blocks)
        ]
        mask_lookup = spark.createDataFrame(
            pa.table(list(zip(*mask_pairs)), names=["mask", "wider"])
        )
        bucketed = to_split.join(F.broadcast(mask_lookup), "mask").select(
            "fingerprint", F.col("wider").alias("mask")
        )
        bucketed = stage(
            bucketed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        # A bucket with fewer unmasked bits than blocks cannot be split further, and is necessarily tiny.
        hot_keys = HotKeys(
            bucketed.filter(F.bit_count("mask") <= 64 - n_blocks), ["mask", "bits"]
        )
        small_buckets, to_split = hot_keys.split(bucketed)
        finalized.append(small_buckets)
        # Safe to collect: there are no more masks than hot keys, whose number is bounded.
        masks = (
            [row.mask for row in to_split.select("mask").distinct().collect()]
            if hot_keys
            else []
        )
    return reduce(DataFrame.union, finalized)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits evenly into ``n_blocks`` blocks and return ``mask`` extended by each, as signed int64s."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _compute_fingerprints(shingle_words: int, texts: TextBlock) -> Columns:
    word_starts, words = texts.lower().split(WHITE_SPACE)
    normalized = np.insert(words.data, words.offsets[1:], ord(" ")).tobytes()
    bounds = words.offsets + np.arange(len(words) + 1)
    text_offsets = np.searchsorted(word_starts, texts.offsets)
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = parent_indices(lengths_to_offsets(n_shingles))
    first_words = concat_ranges(text_offsets[:-1], text_offsets[:-1] + n_shingles)
    starts = bounds[first_words]
    ends = (
        bounds[np.minimum(first_words + shingle_words, text_offsets[text_indices + 1])]
        - 1
    )
    shingles = (
        normalized[start:end]
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )

    # Count set bits one byte position at a time, using a per-text histogram of byte values.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(
                text_indices * 256 + values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            @ byte_to_bits
        )
        fingerprints[:, byte_idx] = np.packbits(
            2 * bit_counts > n_shingles[:, None], bitorder="little"
        )
    return {"fingerprint": fingerprints.view("<i8").ravel()}
